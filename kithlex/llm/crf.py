"""A linear-chain conditional random field (CRF) with batched training and decoding.

Each column of ``features`` is a token, and its entries are row indices into the weights. A chain is a token sequence.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kithlex.llm.characters import concat_ranges

# Longer chains are split into blocks of this many tokens, which are decoded in parallel.
BLOCK_TOKENS = 128


class Chains:
    """A batch of chains in time-major order, longest first, so that each time step is one array operation."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.starts, self.lengths = starts, lengths
        self._widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]

    @cached_property
    def tokens(self) -> np.ndarray:
        """Token indices in time-major order: the first token of every chain, then the second (if any), and so on."""
        sorted_starts = self.starts[np.argsort(-self.lengths, kind="stable")]
        steps = np.repeat(np.arange(len(self._widths)), self._widths)
        return (
            sorted_starts[concat_ranges(np.zeros_like(self._widths), self._widths)]
            + steps
        )

    @cached_property
    def links(self) -> list[tuple[slice, slice]]:
        """The aligned ``(previous, current)`` slices of ``tokens`` for each time step after the first."""
        offsets = [0, *np.cumsum(self._widths).tolist()]
        steps = zip(offsets, offsets[1:], offsets[2:])
        return [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in steps
        ]

    def in_blocks(self, size: int) -> tuple["Chains", np.ndarray]:
        """Split the chains into blocks of at most ``size`` tokens. Also return the starts of continuation blocks."""
        counts = -(-self.lengths // size)
        offsets = concat_ranges(np.zeros_like(counts), counts) * size
        starts = np.repeat(self.starts, counts) + offsets
        return (
            Chains(starts, np.minimum(np.repeat(self.lengths, counts) - offsets, size)),
            starts[offsets > 0],
        )


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    """The emission weight of each feature (row) for each label (column)."""
    transitions: np.ndarray
    """The transition score from one label (row) to the next (column)."""

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores


class Trellis:
    """A Viterbi decoder whose number of array operations does not grow with chain length.

    The blocks of a long chain are first decoded independently. The correct scores are then propagated across each
    block boundary until they converge. Max-plus products quickly become independent of their initial state (Maleki,
    Musuvathi and Mytkowicz, 2014), so this usually takes only a few tokens. Backtracking uses the same fix-up pass.
    The result is always identical to decoding each chain sequentially.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, chains: Chains
    ) -> None:
        self._transitions = transitions
        self._blocks, self._cuts = chains.in_blocks(BLOCK_TOKENS)
        tokens = self._blocks.tokens
        self._places = np.zeros(len(emissions), np.intp)
        self._places[tokens] = np.arange(len(tokens))
        self._continues = np.zeros(len(emissions) + 1, bool)
        self._continues[tokens], self._continues[chains.starts] = True, False
        self._best = best_scores = np.ascontiguousarray(emissions[tokens].T)
        for prev_step, step in self._blocks.links:
            best_scores[:, step] += self._arriving(best_scores[:, prev_step])

        def update_scores(positions: np.ndarray) -> np.ndarray:
            old_scores = best_scores[:, self._places[positions]]
            best_scores[:, self._places[positions]] = new_scores = (
                self.onward(positions - 1) + emissions[positions].T
            )
            return (new_scores != old_scores).any(axis=0)

        self._mend(self._cuts, 1, update_scores)

    def onward(self, tokens: np.ndarray) -> np.ndarray:
        """Return the best path score from each token into each label (row) of the next, excluding its emission."""
        return self._arriving(self._best[:, self._places[tokens]])

    def labels(self) -> np.ndarray:
        """Return the highest-scoring label sequence for each chain. Tokens outside all chains get label 0."""
        best_labels = self._best.argmax(axis=0)
        for prev_step, step in reversed(self._blocks.links):
            best_labels[prev_step] = self._leading_to(prev_step, best_labels[step])

        def update_labels(positions: np.ndarray) -> np.ndarray:
            old_labels = best_labels[prev_indices := self._places[positions - 1]]
            best_labels[prev_indices] = self._leading_to(
                prev_indices, best_labels[self._places[positions]]
            )
            return best_labels[prev_indices] != old_labels

        self._mend(self._cuts[::-1], -1, update_labels)
        labels = np.zeros(len(self._places), np.intp)
        labels[self._blocks.tokens] = best_labels
        return labels

    def _arriving(self, scores: np.ndarray) -> np.ndarray:
        """Apply one max-plus transition, subtracting the maximum score to preserve precision on long chains."""
        return (
            (scores - scores.max(axis=0))[:, None] + self._transitions[:, :, None]
        ).max(axis=0)

    def _leading_to(
        self, indices: slice | np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return (self._best[:, indices] + self._transitions[:, labels]).argmax(axis=0)

    def _mend(
        self,
        frontier: np.ndarray,
        direction: int,
        update: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Recompute the step into each ``frontier`` token, and propagate wherever ``update`` reports a change."""

        def propagate(positions: np.ndarray, steps: int) -> np.ndarray:
            while len(positions) and steps:
                positions = positions[update(positions)] + direction
                steps = steps - 1
                positions = positions[self._continues[positions]]
            return positions

        # Updates that propagate beyond one block would repeatedly redo each other's work, so finish them sequentially.
        for position in propagate(frontier, BLOCK_TOKENS):
            propagate(np.array([position]), len(self._places))


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> np.ndarray:
    """See :meth:`Trellis.labels`."""
    return Trellis(emissions, transitions, chains).labels()


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities of ``chains.tokens`` and the expected transition counts."""
    scores = emissions[chains.tokens]
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = _normalize_rows(exp_emissions)
    beta = np.ones_like(exp_emissions)
    pair_weights = np.zeros_like(exp_transitions)
    for prev_step, step in chains.links:
        alpha[step] = _normalize_rows(
            alpha[prev_step] @ exp_transitions * exp_emissions[step]
        )
    for prev_step, step in reversed(chains.links):
        weighted_beta = _normalize_rows(exp_emissions[step] * beta[step])
        beta[prev_step] = weighted_beta @ exp_transitions.T
        pair_weights += (
            alpha[prev_step]
            / (alpha[prev_step] * beta[prev_step]).sum(axis=1, keepdims=True)
        ).T @ weighted_beta
    return _normalize_rows(alpha * beta), pair_weights * exp_transitions


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    chains: Chains,
    feature_count: int,
    transition_mask: np.ndarray,
    l2_penalty: float = 0.01,
    iterations: int = 200,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of ``labels`` with AdaGrad.

    ``transition_mask`` is a square matrix that marks the allowed label transitions.
    """
    model = LinearChainCRF(
        np.zeros((feature_count, len(transition_mask))), np.zeros(transition_mask.shape)
    )
    transition_penalty = np.where(transition_mask, 0, -1e4)
    true_labels = labels[chains.tokens]
    observed_counts = np.zeros(transition_mask.shape)
    for prev_step, step in chains.links:
        np.add.at(observed_counts, (true_labels[prev_step], true_labels[step]), 1)
    weight_indices = (
        features[:, chains.tokens, None] * len(transition_mask)
        + np.arange(len(transition_mask))
    ).ravel()
    accumulators = [
        np.full(params.shape, 0.1) for params in (model.weights, model.transitions)
    ]
    for _ in range(iterations):
        errors, expected_counts = forward_backward(
            model.emissions(features), model.transitions + transition_penalty, chains
        )
        errors[np.arange(len(true_labels)), true_labels] -= 1
        weight_gradient = np.bincount(
            weight_indices, np.tile(errors.ravel(), len(features)), model.weights.size
        )
        gradients = (
            weight_gradient.reshape(model.weights.shape),
            expected_counts - observed_counts,
        )
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            gradient = gradient + l2_penalty * params
            accumulator += gradient**2
            params -= gradient / np.sqrt(accumulator)
    return LinearChainCRF(
        model.weights.astype(np.float32),
        (model.transitions + transition_penalty).astype(np.float32),
    )
