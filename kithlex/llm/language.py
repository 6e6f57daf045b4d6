"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. Closely related
languages thus get a classifier trained only on their differences, and the number of classifiers grows
quadratically with family size rather than with the total number of languages.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from kithlex.llm.batches import iter_text_chunks, make_text_udf, unique_column_name
from kithlex.llm.characters import (
    LOWER,
    Characters,
    kind_table,
    lower_table,
    l2_normalize_rows,
)
from kithlex.llm.sections import count_by_sections
from kithlex.operators.ranking import number_rows
from kithlex.operators.skew import repartition_if_small
from kithlex.sources.scratch import materialize
from kithlex.sources.shipping import distribute_package

UNDETERMINED = "und"

# Language families by ISO 639-1 code. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 12
NUM_FEATURES = 1 << _FEATURE_BITS

# Lengths, in words, of the excerpts used to augment each training text.
_EXCERPT_WORDS = (2, 5, 12)

# Larger models are rejected, because the model is broadcast and holds NUM_FEATURES weights per classifier.
MAX_CLASSIFIERS = 8_192


@cache
def _letter_table() -> np.ndarray:
    """Return a lookup table that maps letters to lowercase and all other code points to zero."""
    return np.where(kind_table() >= LOWER, lower_table(), 0).astype(np.uint32)


def _count_ngrams(texts: list[str]) -> np.ndarray:
    characters = Characters.of(texts)
    letters = _letter_table().take(characters.codes)
    positions = np.flatnonzero(letters)
    row_offsets = characters.owners(positions) << _FEATURE_BITS
    counts = np.zeros(len(texts) * NUM_FEATURES, np.int64)
    hashes = np.zeros(len(positions), np.uint32)
    # Every text ends in a line feed, so position -1 is a word boundary as well.
    for offset in (0, 1, -1):
        hashes = (hashes ^ (hashes >> 15) ^ letters[positions + offset]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            row_offsets + (hashes >> (32 - _FEATURE_BITS)), minlength=len(counts)
        )
    return counts.reshape(-1, NUM_FEATURES)


def ngram_features(texts: list[str]) -> np.ndarray:
    """Return an L2-normalized vector of hashed character 1- to 3-grams per text, or zeros if it has no letters."""
    return l2_normalize_rows(
        np.sqrt(count_by_sections(_count_ngrams, texts), dtype=np.float32)
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 1.0, max_epochs: int = 50
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and no intercept by dual coordinate descent, and return its weights.

    Class weights are balanced, so the +1 and -1 labels have equal total weight regardless of their row counts.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge = class_sizes / (cost * max(len(labels), 1))
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        gradients = labels * (features @ weights) - 1 + ridge * duals
        violating_rows = np.flatnonzero(
            np.where(duals > 0, np.abs(gradients), -gradients) > 0.002
        )
        if not len(violating_rows):
            break
        for row in rng.permutation(violating_rows):
            gradient = (
                labels[row] * (features[row] @ weights) - 1 + ridge[row] * duals[row]
            )
            delta = max(-duals[row], -gradient / hessian_diag[row])
            duals[row] += delta
            weights += np.float32(delta * labels[row]) * features[row]
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one binary SVM per pair of classes."""

    rivals: Sequence[str]
    weights: np.ndarray
    """One column per class pair in ``combinations(rivals, 2)``. A positive margin favours the first class."""

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index of the class with the most votes and its minimum pairwise probability.

        Ties are broken by higher probability, then by class order.
        """
        votes = np.zeros((len(features), len(self.rivals)))
        min_probs = np.ones_like(votes)
        # For class probability p, the margin that minimizes the squared hinge loss is 2p - 1.
        pair_probs = (np.clip(features @ self.weights, -1, 1) + 1) / 2
        for prob, (first, second) in zip(
            pair_probs.T, combinations(range(len(self.rivals)), 2)
        ):
            for class_id, class_prob in ((first, prob), (second, 1 - prob)):
                votes[:, class_id] += class_prob > 0.5
                np.minimum(
                    min_probs[:, class_id], class_prob, out=min_probs[:, class_id]
                )
        predictions = np.argmax(votes + min_probs / 2, axis=1)
        return predictions, min_probs[np.arange(len(predictions)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return predictions
        features = ngram_features(texts)
        has_letters = features.any(axis=1)
        families, family_probs = self.families.decide(features)
        for family in np.unique(families[has_letters]):
            rows = np.flatnonzero(has_letters & (families == family))
            class_ids, probs = self.languages[family].decide(features[rows])
            for row, class_id, prob in zip(rows, class_ids, probs * family_probs[rows]):
                predictions[row] = (
                    self.languages[family].rivals[class_id],
                    float(prob),
                )
        return predictions


def _augment_with_excerpts(text: str) -> list[str]:
    """Return the text and a few short excerpts, so that the model learns to classify very short inputs."""
    words = text.split()
    starts = (
        len(words) * i // (len(_EXCERPT_WORDS) + 1)
        for i in range(1, len(_EXCERPT_WORDS) + 1)
    )
    return [
        text,
        *(
            " ".join(words[start : start + length])
            for start, length in zip(starts, _EXCERPT_WORDS)
        ),
    ]


def _fit_pairwise_svm(rows: pa.Table) -> pa.Table:
    """Fit an SVM on the ``(duel, key, sign, text)`` rows of one class pair and return ``(duel, weights)``."""
    rows = rows.sort_by([("key", "ascending"), ("sign", "ascending")])
    labels = np.repeat(rows["sign"].to_numpy(), len(_EXCERPT_WORDS) + 1)
    features = np.empty((len(labels), NUM_FEATURES), np.float32)
    offset = 0
    for texts in iter_text_chunks(rows["text"]):
        examples = [
            example for text in texts for example in _augment_with_excerpts(text)
        ]
        features[offset : offset + len(examples)] = ngram_features(examples)
        offset += len(examples)
    return pa.table(
        {"duel": rows["duel"][:1], "weights": [fit_svm(features, labels).tobytes()]}
    )


def _sample_per_language(labelled_df: DataFrame, max_per_language: int) -> DataFrame:
    """Return ``(lang, key, text, rank)`` for each language's lowest-hash distinct texts that contain a letter."""
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    keyed_df = valid_df.withColumn("key", xxhash64("lang", "text"))
    ranked_df = number_rows(
        keyed_df.select("lang", "key").distinct(), ["lang"], ["key"], "rank"
    )
    sampled_keys_df = materialize(
        ranked_df.filter(col("rank") <= max_per_language).select("key", "rank")
    )
    return materialize(keyed_df.join(sampled_keys_df, "key").dropDuplicates(["key"]))


def fit_languages(
    labelled_df: DataFrame,
    per_side: int = 750,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a language identification model on ``(text, lang)`` rows, fitting each pairwise SVM in its own task.

    Each SVM uses at most ``per_side`` texts per class. A family's texts are sampled evenly across its languages.
    Rows with a null language or no letters are ignored, and the rest are deduplicated.
    """
    spark = labelled_df.sparkSession
    sample_df = _sample_per_language(labelled_df, per_side)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(
        row.lang
        for row in sample_df.select("lang").distinct().take(MAX_CLASSIFIERS + 2)
    ):
        languages_by_family[family_by_language.get(language, language)].append(language)

    # One group of classes per one-vs-one classifier, where each class is the list of languages it covers.
    class_groups = [
        list(languages_by_family.values()),
        *(
            [[language] for language in family]
            for family in languages_by_family.values()
        ),
    ]
    pair_counts = [len(classes) * (len(classes) - 1) // 2 for classes in class_groups]
    if sum(pair_counts) > MAX_CLASSIFIERS:
        raise ValueError(
            f"the labels need more than {MAX_CLASSIFIERS} machines; group the languages into families"
        )
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes, 2)
    ]
    pair_labels = [
        (pair_id, label, language)
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    row_number = F.row_number().over(
        Window.partitionBy("duel", "sign").orderBy("rank", "lang")
    )
    distribute_package(spark)
    weights_df = (
        sample_df.join(
            broadcast(
                spark.createDataFrame(pair_labels, "duel int, sign int, lang string")
            ),
            "lang",
        )
        .withColumn("place", row_number)
        .filter(col("place") <= per_side)
        .select("duel", "key", "sign", "text")
        .repartitionById(max(len(class_pairs), 1), "duel")
        .groupBy("duel")
        .applyInArrow(_fit_pairwise_svm, "duel int, weights binary")
    )
    weights = np.zeros((NUM_FEATURES, len(class_pairs)), np.float32)
    for row in weights_df.collect():
        weights[:, row.duel] = np.frombuffer(row.weights, np.float32)
    family_weights, *language_weights = np.hsplit(weights, np.cumsum(pair_counts)[:-1])
    return LanguageModel(
        OneVsOneClassifier(list(languages_by_family), family_weights),
        list(map(OneVsOneClassifier, languages_by_family.values(), language_weights)),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the language predicted from the full ``text``, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no training labels.
    Rows are scored independently and never shuffled, so duplicate rows get identical results and empty input gives
    empty output. Very long texts are processed in sections, but a run without ASCII whitespace is never split.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    temp_col = unique_column_name(documents, "found")
    fields = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    return (
        repartition_if_small(documents)
        .withColumn(temp_col, predict_udf("text"))
        .withColumns(fields)
        .drop(temp_col)
    )
