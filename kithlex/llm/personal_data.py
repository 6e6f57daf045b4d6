"""Detect and redact personal data (PII).

Regex patterns match fixed formats. A conditional random field (CRF) over word shapes detects what they cannot: names,
street addresses, birth dates, ID numbers, and numbers in other formats.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    length,
    try_divide,
)

from kithlex.llm.batches import make_text_udf
from kithlex.llm.characters import (
    DIGIT,
    LOWER,
    NEWLINE,
    SPACE,
    SYMBOL,
    Characters,
    HashIndex,
    hash_slices,
    kind_table,
    lower_table,
    combine_hashes,
    find_runs,
    shape_table,
)
from kithlex.llm.crf import LinearChainCRF, Chains, Trellis, fit_crf, viterbi
from kithlex.llm.personal_patterns import (
    PATTERN_KINDS,
    is_valid_candidate,
    find_pattern_spans,
)
from kithlex.llm.sampling import sample_by_hash
from kithlex.llm.sections import iter_sections_with_context, separate_long_texts
from kithlex.operators.skew import repartition_if_small

Span = tuple[str, int, int, str]
BY_PATTERN, BY_MODEL = "pattern", "model"
_LABELLED_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# These characters do not split a token when they appear between two letters or digits.
_CONNECTORS = ".-_@:/'+"

# For each attribute, the relative token offsets at which it is used as a feature.
_FEATURE_WINDOWS = {
    "shape": (-1, 0, 1),
    "makeup": (-2, -1, 0, 1, 2),
    "cue": (-4, -3, -2, -1, 0, 1, 2, 3),
}
_CONTEXT_RADIUS = 4

# Words that occur in or near personal data, one string per category. Other words are represented by shape only.
_CUE_WORDS = (
    "mr mrs ms mx dr prof mme mlle sra srta",
    "dear herr herrn frau monsieur madame señor señora m'appelle llamo",
    "name surname nachname vorname prénom apellido",
    "sincerely regards cordialement atentamente",
    "street road avenue lane drive boulevard terrace straße strasse allee",
    "rue calle avenida paseo",
    "born birth dob geboren geburtsdatum naissance nacimiento nacido nacida",
    "phone telephone tel mobile fax call telefon téléphone teléfono appelez",
    "ssn passport iban dni reisepass passeport pasaporte",
    "ask contact email meet met phoned ring tell thank thanked told",
    "author customer employee applicant patient tenant signed",
    "adam alice andrew anna barbara daniel david elizabeth emily emma george helen james jennifer john joseph karen "
    "laura linda lisa mary matthew michael patricia paul peter richard robert sarah steven susan thomas william "
    "andreas hans jürgen katrin klaus monika petra sabine stefan ursula wolfgang "
    "camille claire françois isabelle jacques marie michel nathalie philippe pierre sophie "
    "antonio carlos carmen diego francisco isabel javier josé juan lucía luis manuel maria maría miguel "
    "ahmed aisha fatima ivan mohammed olga priya rahul yuki",
    "january february march april may june july august september october november december",
)

_CHUNK_BYTES = 1 << 20

# The training data is collected to the driver, so its size is capped.
MAX_TRAINING_CHARACTERS = 500_000


@cache
def _char_class_table() -> np.ndarray:
    """Map each code point to the bit flag of its character class. Each connector has its own flag."""
    table = np.uint16(1) << kind_table()
    table[[ord(connector) for connector in _CONNECTORS]] = 1 << np.arange(
        8, 8 + len(_CONNECTORS)
    )
    return table & ~np.uint16(1)


@cache
def _build_cue_index() -> tuple[HashIndex, np.ndarray]:
    """Return a hash index of the cue words and their category hashes, indexed by :meth:`HashIndex.numbers`."""
    cues = Characters.of(_CUE_WORDS)
    starts, ends = find_runs(cues.kinds != SPACE)
    hashes = hash_slices(cues.codes, starts, ends)
    index = HashIndex(hashes)
    categories = np.zeros(len(hashes) + 1, np.uint64)
    categories[index.numbers(hashes)] = cues.owners(starts) + 1
    return index, combine_hashes(categories)


class Tokens:
    """A batch of texts tokenized into words, numbers and single symbols. Each line is a padded CRF chain."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.characters = characters = Characters.of(texts)
        char_flags = _char_class_table().take(characters.codes)
        in_word = characters.kinds >= DIGIT
        in_word[1:-1] |= (char_flags[1:-1] >= 1 << 8) & in_word[:-2] & in_word[2:]
        is_symbol = (characters.kinds == SYMBOL) & ~in_word
        self.starts = np.flatnonzero(in_word & ~np.roll(in_word, 1) | is_symbol)
        self.ends = np.flatnonzero(in_word & ~np.roll(in_word, -1) | is_symbol) + 1

        line_ends = np.unique(
            np.searchsorted(self.starts, np.flatnonzero(characters.codes == NEWLINE))
        )
        lengths = np.diff(line_ends, prepend=0)
        line_starts = (
            line_ends - lengths + _CONTEXT_RADIUS * np.arange(1, len(lengths) + 1)
        )
        self.slots = np.arange(len(self.starts)) + np.repeat(
            _CONTEXT_RADIUS * np.arange(1, len(lengths) + 1), lengths
        )
        self.slot_count = len(self.starts) + _CONTEXT_RADIUS * (len(lengths) + 1)
        self.chains = Chains(line_starts, lengths)

        # A word shape keeps every digit and symbol, and collapses each run of letters to X or x: Xx, 000-00-0000.
        shapes = shape_table().take(characters.codes)
        shape_mask = (characters.kinds < LOWER) | (
            characters.kinds != np.roll(characters.kinds, 1)
        )
        shape_offsets = np.cumsum(shape_mask)
        follows_space = characters.kinds[self.starts - 1] == SPACE
        cue_index, categories = _build_cue_index()
        self.attributes = {
            "shape": hash_slices(
                shapes[shape_mask],
                shape_offsets[self.starts] - 1,
                shape_offsets[self.ends - 1],
            ),
            "makeup": combine_hashes(
                np.bitwise_or.reduceat(char_flags, self.starts).astype(np.uint64)
                | follows_space
            ),
            "cue": categories[
                cue_index.numbers(
                    hash_slices(
                        lower_table().take(characters.codes), self.starts, self.ends
                    )
                )
            ],
        }

    def features(self, vocabularies: dict[str, HashIndex]) -> tuple[np.ndarray, int]:
        """Return the feature IDs for every slot and the size of the feature space."""
        rows, feature_offset = [], 0
        for name, distances in _FEATURE_WINDOWS.items():
            # ID 0 is out-of-vocabulary, followed by the vocabulary IDs and then the padding ID.
            values = np.full(self.slot_count, len(vocabularies[name]) + 1)
            values[self.slots] = vocabularies[name].numbers(self.attributes[name])
            for distance in distances:
                rows.append(np.roll(values, -distance) + feature_offset)
                feature_offset += len(vocabularies[name]) + 2
        return np.stack(rows), feature_offset


class _DecodedSection(NamedTuple):
    """The decoding result for the tokens that start in one section of a text."""

    tagged: np.ndarray
    """Start offsets, end offsets and labels of the tokens inside spans."""
    first_label: int | None
    """Label of the first token, or None if that token starts a line."""
    onward: np.ndarray
    """Scores carried into the next section; see :meth:`Trellis.onward`."""
    suits: np.ndarray
    """For each possible label of the next token, whether this label sequence is still optimal."""


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger with BIO labels: 0 is outside, 2k + 1 begins a span of kind k and 2k + 2 continues it."""

    kinds: Sequence[str]
    known: dict[str, HashIndex]
    model: LinearChainCRF
    caution: float

    def tag(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Return the ``(kind, start, end)`` spans of each text's most likely label sequence.

        Very long texts are decoded in sections, with scores carried across section boundaries. Features are computed
        within a context margin around each section, which only a token or gap of thousands of characters can exceed.
        """
        short_texts, long_texts = separate_long_texts(texts)
        tokens = Tokens(short_texts)
        labels = viterbi(
            self._emissions(tokens), self.model.transitions, tokens.chains
        )[tokens.slots]
        spans = [[] for _ in texts]
        offsets = tokens.characters.offsets.tolist()
        for kind, start, end in self._spans(
            *np.stack([tokens.starts, tokens.ends, labels])[:, labels > 0]
        ):
            row = bisect_right(offsets, start) - 1
            spans[row].append((kind, start - offsets[row], end - offsets[row]))
        for row, text in long_texts.items():
            spans[row] = self._tag_in_sections(text)
        return spans

    def _emissions(self, tokens: Tokens) -> np.ndarray:
        emissions = self.model.emissions(tokens.features(self.known)[0])
        emissions[:, 1::2] -= self.caution
        emissions[tokens.chains.starts, 2::2] = -np.inf
        return emissions

    def _spans(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
    ) -> list[tuple[str, int, int]]:
        """Merge tagged tokens into ``(kind, start, end)`` spans."""
        is_span_start = labels % 2 == 1
        kinds = [self.kinds[label // 2] for label in labels[is_span_start]]
        return list(
            zip(
                kinds,
                starts[is_span_start].tolist(),
                ends[np.roll(is_span_start, -1)].tolist(),
            )
        )

    def _tag_in_sections(self, text: str) -> list[tuple[str, int, int]]:
        """Tag a long text with a forward and a backward pass over its sections.

        The backward pass re-decodes a section only if its last label is not optimal given the next label.
        """
        decoded, incoming_scores = [], None
        for section in iter_sections_with_context(text):
            if result := self._decode_section(*section, incoming_scores, None):
                decoded.append((section, incoming_scores, result))
                incoming_scores = result.onward
        tagged = [np.zeros((3, 0), np.intp)]
        next_label = None
        for section, incoming_scores, result in reversed(decoded):
            if next_label is not None and not result.suits[next_label]:
                result = self._decode_section(*section, incoming_scores, next_label)
            tagged.append(result.tagged)
            next_label = result.first_label
        return self._spans(*np.hstack(tagged[::-1]))

    def _decode_section(
        self,
        positions: range,
        offset: int,
        excerpt: str,
        incoming_scores: np.ndarray | None,
        next_label: int | None,
    ) -> _DecodedSection | None:
        """Decode one section, or return None if no token starts in it.

        ``incoming_scores`` come from the token before the section; ``next_label`` is the label of the token after it.
        """
        tokens = Tokens([excerpt])
        transitions = self.model.transitions
        token_slice = slice(
            *np.searchsorted(tokens.starts + offset, [positions.start, positions.stop])
        )
        if not len(slots := tokens.slots[token_slice]):
            return None
        emissions = self._emissions(tokens)
        continues_line = (
            incoming_scores is not None and slots[0] not in tokens.chains.starts
        )
        emissions[slots[0]] += incoming_scores if continues_line else 0
        emissions[slots[-1]] += 0 if next_label is None else transitions[:, next_label]
        chain_starts = np.flatnonzero(np.diff(slots, prepend=-2) > 1)
        trellis = Trellis(
            emissions,
            transitions,
            Chains(slots[chain_starts], np.diff(chain_starts, append=len(slots))),
        )
        labels = trellis.labels()[slots]
        outgoing_scores = trellis.onward(slots[-1:])[:, 0]
        tagged = np.stack(
            [
                tokens.starts[token_slice] + offset,
                tokens.ends[token_slice] + offset,
                labels,
            ]
        )[:, labels > 0]
        return _DecodedSection(
            tagged,
            labels[0] if continues_line else None,
            outgoing_scores,
            transitions[labels[-1]] == outgoing_scores,
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans, plus the CRF spans that pass validation and are not fully covered by them."""
        results = []
        for text, model_spans in zip(texts, self.tag(texts)):
            spans = [(*span, BY_PATTERN) for span in find_pattern_spans(text)]
            if model_spans := [
                (kind, start, end)
                for kind, start, end in model_spans
                if is_valid_candidate(kind, text[start:end])
            ]:
                covered = np.zeros(len(text), bool)
                for _, start, end, _ in spans:
                    covered[start:end] = True
                spans += [
                    (kind, start, end, BY_MODEL)
                    for kind, start, end in model_spans
                    if not covered[start:end].all()
                ]
            results.append(
                sorted(spans, key=lambda span: (self.kinds.index(span[0]), *span[1:]))
            )
        return results


def train_tagger(
    examples: Sequence[tuple[str, Sequence[tuple[str, int, int]]]],
    span_penalty: float = 2.0,
) -> Tagger:
    """Train the CRF on texts annotated with ``(kind, start, end)`` spans. If spans overlap, only the first is used.

    ``span_penalty`` is subtracted from every span's score during decoding, since personal data is far rarer in a
    corpus than in the training examples.
    """
    tokens = Tokens([text for text, _ in examples])
    kinds = [
        *PATTERN_KINDS,
        *sorted(
            {kind for _, spans in examples for kind, _, _ in spans} - set(PATTERN_KINDS)
        ),
    ]
    labels = np.zeros(tokens.slot_count, np.intp)
    for offset, (text, spans) in zip(tokens.characters.offsets, examples):
        for kind, start, end in spans:
            first_token = np.searchsorted(tokens.ends, offset + max(start, 0), "right")
            slots = tokens.slots[
                first_token : np.searchsorted(
                    tokens.starts, offset + min(end, len(text))
                )
            ]
            if not labels[slots].any():
                # A multi-line span restarts with a begin label on each line.
                labels[slots] = (
                    2 * kinds.index(kind) + 1 + (np.diff(slots, prepend=0) == 1)
                )
    vocabularies = {
        name: HashIndex(hashes) for name, hashes in tokens.attributes.items()
    }
    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    features, feature_count = tokens.features(vocabularies)
    return Tagger(
        kinds,
        vocabularies,
        fit_crf(features, labels, tokens.chains, feature_count, allowed_transitions),
        span_penalty,
    )


def fit_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Run :func:`train_tagger` on at most ``max_examples`` rows of ``(text, spans: array<struct<kind, start, end>>)``.

    Null texts and spans containing nulls are ignored, and rows are deduplicated. A model trained without any spans
    predicts none.
    """
    sample_df = sample_by_hash(
        labelled_df.select("text", "spans").dropna(subset="text"), max_examples
    )
    if (
        sample_df.select(F.sum(length("text"))).first()[0] or 0
    ) > MAX_TRAINING_CHARACTERS:
        raise ValueError(
            f"the examples exceed {MAX_TRAINING_CHARACTERS} characters; label sentences, not documents"
        )
    examples = []
    for row in sorted(sample_df.collect(), key=lambda row: row.key):
        spans = (
            (span.kind, span.start, span.end)
            for span in row.spans or ()
            if span is not None
        )
        examples.append((row.text, [span for span in spans if None not in span]))
    return train_tagger(examples)


def find_personal_data(
    documents: DataFrame, tagger: Tagger, output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col`` with the ``(kind, start, end, found_by)`` spans in each row's full ``text``.

    Offsets are in code points and ends are exclusive. Spans are sorted by kind (regex kinds first), then by
    position, and may overlap. Null or empty texts have no spans. Rows are processed independently without a shuffle,
    so duplicate rows get identical spans and an empty input produces an empty output.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    return_type = "array<struct<kind: string, start: int, end: int, found_by: string>>"
    find_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_tagger.value.find(texts),
        return_type,
        _CHUNK_BYTES,
    )
    return repartition_if_small(documents).withColumn(output_col, find_udf("text"))


def evaluate_tagger(labelled_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``(kind, labelled, found, precision, recall)`` for the CRF alone, without the regex patterns.

    The input schema is the same as for :func:`fit_tagger`. A predicted span is correct only if its kind, start and
    end all match. Precision and recall are null when their denominator is zero.
    """
    tag_udf = make_text_udf(
        labelled_df.sparkSession, tagger.tag, _LABELLED_SPANS_SCHEMA, _CHUNK_BYTES
    )
    true_spans = array_compact(
        coalesce(col("spans").cast(_LABELLED_SPANS_SCHEMA), array())
    )
    comparison_df = labelled_df.select(
        true_spans.alias("truth"), tag_udf("text").alias("tagged")
    )
    spans_df = comparison_df.withColumn("span", explode(array_union("truth", "tagged")))
    is_labelled, is_predicted = (
        array_contains(column, col("span")) for column in comparison_df.columns
    )
    num_labelled, num_predicted, true_positives = map(
        count_if, (is_labelled, is_predicted, is_labelled & is_predicted)
    )
    metrics = try_divide(true_positives, num_predicted).alias("precision"), try_divide(
        true_positives, num_labelled
    ).alias("recall")
    return spans_df.groupBy("span.kind").agg(
        num_labelled.alias("labelled"), num_predicted.alias("found"), *metrics
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder for its first span's kind, such as ``[EMAIL]``."""
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Redact the spans that :func:`find_personal_data` detects in ``text``. All rows are kept and nulls stay null."""
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: list[str]) -> list[str | None]:
        return [
            redact(text, spans) if spans else None
            for text, spans in zip(texts, broadcast_tagger.value.find(texts))
        ]

    redact_udf = make_text_udf(
        documents.sparkSession, redact_batch, "string", _CHUNK_BYTES
    )
    return repartition_if_small(documents).withColumn(
        "text", coalesce(redact_udf("text"), "text")
    )
