"""Matrix-free Chebyshev-filtered subspace iteration (Zhou and Saad, 2007) for a covariance matrix.

A Chebyshev polynomial stays within [-1, 1] over the unwanted eigenvalues and grows faster than any other outside
that interval. Applying it to a block of vectors costs one matrix product per degree. QR and a Rayleigh-Ritz step then
turn the block into approximate eigenvectors, whose residuals are used to check convergence.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count as count_from

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps

# Minimum number of extra vectors in the block beyond those requested. They widen the gap to the damped eigenvalues.
_GUARD_VECTORS = 24

_MAX_DEGREE = 12

# Maximum amplification of one target direction relative to another, so that QR retains half the significant digits.
_MAX_AMPLIFICATION_RATIO = 1e8

# A block that has not converged after this many filters ends inside an eigenvalue cluster, so its size is doubled.
_FILTERS_PER_WIDTH = 8

_LANCZOS_STEPS = 32


@dataclass(frozen=True)
class Eigenpairs:
    values: np.ndarray
    """Eigenvalues in descending order."""
    vectors: np.ndarray
    """Eigenvectors as orthonormal columns."""
    residuals: np.ndarray
    """The norm of ``V v - e v`` for each pair. A true eigenvalue lies within that distance of ``e``."""
    passes: int


class _BlockMultiplier:
    """Computes block products, with an extra column for a Lanczos estimate of the spectrum's lower bound."""

    def __init__(self, matmul: Product, start: np.ndarray) -> None:
        self._product = matmul
        self._krylov = start / np.linalg.norm(start)
        self._images = start[:, :0]
        self.count, self.floor = 0, 0.0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.count += 1
        if self.count > min(_LANCZOS_STEPS, len(block)):
            return self._product(block)
        products, lanczos_product = np.hsplit(
            self._product(np.hstack([block, self._krylov[:, -1:]])), [-1]
        )
        self._images = np.hstack([self._images, lanczos_product])
        values, _, _, residuals = _rayleigh_ritz(self._krylov, self._images)
        self.floor = max(values[-1] - residuals[-1], 0.0)
        self._krylov = np.hstack(
            [self._krylov, _orthonormalize(self._krylov, lanczos_product)[:, -1:]]
        )
        return products


def _orthonormalize(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.hstack(blocks)).Q


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, with their vectors, matrix products and residual norms."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    products = products @ rotation[:, ::-1]
    return (
        values,
        vectors,
        products,
        np.linalg.norm(products - vectors * values, axis=0),
    )


def chebyshev_filter(
    matmul: Product,
    block: np.ndarray,
    products: np.ndarray,
    interval: tuple[float, float],
    degree: int,
    converged: np.ndarray,
) -> np.ndarray:
    """Apply the Chebyshev filter of the given degree that damps ``interval``. ``products`` is ``matmul(block)``.

    At every step, columns are rescaled and orthogonalized against the ``converged`` eigenvectors.
    """
    centre = (interval[1] + interval[0]) / 2
    radius = (interval[1] - interval[0]) / 2
    prev_block = block
    block = (products - centre * block) / radius
    for _ in range(degree - 1):
        block = block - converged @ (converged.T @ block)
        scales = np.maximum(np.linalg.norm(block, axis=0), 1.0)
        prev_block = prev_block / scales
        block = block / scales
        prev_block, block = (
            block,
            2 * (matmul(block) - centre * block) / radius - prev_block,
        )
    return block


def _choose_filter_degree(
    unconverged_values: np.ndarray, residual_ratio: float, interval: tuple[float, float]
) -> int:
    """Return the degree that reduces residuals by a factor of ``residual_ratio``, capped for numerical stability."""
    scaled_values = (2 * unconverged_values - sum(interval)) / (
        interval[1] - interval[0]
    )
    max_growth_rate, min_growth_rate = np.arccosh(
        np.maximum(scaled_values[[0, -1]], 1.0)
    )
    required_degree = math.log(4 * residual_ratio) / max(
        min_growth_rate, _ROUNDING_TOLERANCE
    )
    max_stable_degree = math.log(_MAX_AMPLIFICATION_RATIO) / max(
        max_growth_rate - min_growth_rate, _ROUNDING_TOLERANCE
    )
    return max(
        min(math.ceil(required_degree), math.floor(max_stable_degree), _MAX_DEGREE), 1
    )


def leading_eigenpairs(
    matmul: Product, dim: int, k: int, tolerance: float = 1e-13, seed: int = 0
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of the positive semidefinite matrix applied by ``matmul``.

    A pair has converged once its residual is within ``tolerance`` times the geometric mean of its eigenvalue and the
    largest one, or within rounding error of the largest. The iteration always terminates, since a stalled block grows
    until it spans the full space, where the Rayleigh-Ritz step is exact.
    """
    rng, k = np.random.default_rng(seed), min(k, dim)
    multiplier = _BlockMultiplier(matmul, rng.standard_normal((dim, 1)))
    block_size = k + max(k // 2, _GUARD_VECTORS)
    # Rotating a block that spans the full space would only add rounding errors.
    basis = (
        _orthonormalize(rng.standard_normal((dim, block_size)))
        if block_size < dim
        else np.eye(dim)
    )
    for iteration in count_from(1):
        values, basis, products, residuals = _rayleigh_ritz(basis, multiplier(basis))
        thresholds = np.maximum(
            tolerance * np.sqrt(np.abs(values[:k])) * abs(values[0]) ** 0.5,
            _ROUNDING_TOLERANCE * values[0],
        )
        is_converged = residuals[:k] <= thresholds
        if is_converged.all() or basis.shape[1] == dim:
            return Eigenpairs(values[:k], basis[:, :k], residuals[:k], multiplier.count)
        converged_count = int(np.argmin(is_converged))
        interval = (
            min(multiplier.floor, values[-1] - _ROUNDING_TOLERANCE * values[0]),
            values[-1],
        )
        # Limit the degree in early iterations, while the bounds of the damped interval are still rough estimates.
        degree = min(
            _choose_filter_degree(
                values[converged_count:k], (residuals[:k] / thresholds).max(), interval
            ),
            4 * iteration,
        )
        converged = basis[:, :converged_count]
        filtered = chebyshev_filter(
            multiplier,
            basis[:, converged_count:],
            products[:, converged_count:],
            interval,
            degree,
            converged,
        )
        extra_vectors = rng.standard_normal(
            (dim, 0 if iteration % _FILTERS_PER_WIDTH else basis.shape[1])
        )
        basis = _orthonormalize(converged, filtered, extra_vectors)
