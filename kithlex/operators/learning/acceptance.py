"""Predict the probability that a friend suggestion is accepted, using logistic regression.

Suggestions are rows of ``(suggestion_id, user_id, candidate_id)``; historical ones also have an ``outcome``.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    count,
    greatest,
    lit,
    ln,
    log1p,
    zeroifnull,
)

from kithlex.operators.friends.lists import all_users, entries, listed_counts
from kithlex.operators.friends.mutual import shared_lists
from kithlex.operators.friends.stripes import PAIR
from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# User and candidate target encodings are smoothed with this many pseudo-observations at the mean acceptance rate.
_PRIOR_SUGGESTIONS = 10


def _graph_measures() -> list[Column]:
    mutual = zeroifnull("mutual")
    union_size = (
        zeroifnull("user_id_popularity")
        + zeroifnull("candidate_id_popularity")
        - mutual
    )
    count_cols = [
        "mutual",
        "closeness",
        *(f"{key}_{suffix}" for key in PAIR for suffix in ("popularity", "friends")),
    ]
    return [
        *(log1p(zeroifnull(name)) for name in count_cols),
        mutual > 0,
        mutual / greatest(union_size, lit(1)),
        zeroifnull("lists"),
        zeroifnull("is_listed"),
        col("user_id") == col("candidate_id"),
    ]


def graph_features(suggestions: DataFrame, friend_lists: DataFrame) -> DataFrame:
    """Add ``graph_features``, an array of degree and connectivity features for the user and candidate."""
    suggestions, row_count = materialize_with_count(suggestions)
    pairs = materialize(
        suggestions.filter(col("user_id") != col("candidate_id"))
        .select(*PAIR)
        .distinct()
    )
    mutual_stats = (
        shared_lists(pairs, row_count, friend_lists)
        .groupBy(*PAIR)
        .agg(
            F.sum("copies").alias("mutual"),
            F.sum(col("copies") / ln("list_size")).alias("closeness"),
        )
    )
    users = materialize(
        all_users(friend_lists).join(listed_counts(friend_lists), "user_id", "left")
    )
    edges = entries(friend_lists).distinct().withColumn("present", lit(1))

    enriched = suggestions
    for key in PAIR:
        degrees = users.toDF(key, f"{key}_popularity", f"{key}_friends")
        enriched = salted_join(
            enriched, degrees, key, frequent_keys(suggestions, key, row_count), "left"
        )
    enriched = (
        enriched.join(mutual_stats, PAIR, "left")
        .join(edges.toDF(*PAIR, "lists"), PAIR, "left")
        .join(edges.toDF(*reversed(PAIR), "is_listed"), PAIR, "left")
    )
    features = array(*(feature.cast("double") for feature in _graph_measures()))
    return materialize(
        enriched.select(*suggestions.columns, features.alias("graph_features"))
    )


def _with_features(
    suggestions: DataFrame, model_path: str, row_residual: Column | None = None
) -> DataFrame:
    """Add the ``features`` vector: graph features plus user and candidate target encodings from stored statistics.

    For training rows, pass ``row_residual`` to use leave-one-out encoding and avoid label leakage.
    """
    enriched = suggestions
    encodings = []
    row_count = suggestions.count()
    for key in PAIR:
        reader = suggestions.sparkSession.read.schema(
            f"{key} bigint, shown bigint, surplus double"
        )
        stats = reader.parquet(f"{model_path}/records_by_{key}").toDF(
            key, f"{key}_shown", f"{key}_surplus"
        )
        enriched = salted_join(
            enriched, stats, key, frequent_keys(suggestions, key, row_count), "left"
        )
        impressions = zeroifnull(f"{key}_shown")
        residual_sum = zeroifnull(f"{key}_surplus")
        if row_residual is not None:
            impressions = impressions - 1
            residual_sum = residual_sum - row_residual
        encodings.append(residual_sum / (impressions + _PRIOR_SUGGESTIONS))
    features = array_to_vector(concat("graph_features", array(*encodings)))
    return enriched.select(*suggestions.columns, features.alias("features"))


def train_acceptance(history: DataFrame, model_path: str) -> None:
    """Fit and save a model on suggestions with a known outcome. ``history`` must include :func:`graph_features`."""
    label = (col("outcome") == "accepted").cast("double")
    labelled, metrics = materialize_with_metrics(
        history.dropna(subset="outcome").withColumn("label", label),
        rows=count("*"),
        rate=avg("label"),
    )
    residual = col("label") - (metrics["rate"] or 0.0)
    for key in PAIR:
        stats = labelled.groupBy(key).agg(
            count("*").alias("shown"), F.sum(residual).alias("surplus")
        )
        stats.write.parquet(f"{model_path}/records_by_{key}")
    # Apply add-one smoothing to the intercept and a fixed prior to the weights. Both matter less as the training set
    # grows, and keep the model well-defined when the history is empty or contains only one class.
    smoothing = history.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"),
        array_to_vector(array_repeat(lit(0.0), len(_graph_measures()) + len(PAIR))),
    )
    examples = materialize(
        _with_features(labelled, model_path, residual)
        .select("label", "features")
        .union(smoothing)
    )
    regression = LogisticRegression(
        regParam=_PRIOR_SUGGESTIONS / (metrics["rows"] + 2), maxIter=25, tol=1e-4
    )
    regression.fit(examples).save(f"{model_path}/regression")


def score_acceptance(suggestions: DataFrame, model_path: str) -> DataFrame:
    """Return ``(suggestion_id, user_id, candidate_id, probability)`` for suggestions with :func:`graph_features`."""
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    scored = model.transform(_with_features(suggestions.drop("outcome"), model_path))
    return scored.select(
        "suggestion_id", *PAIR, vector_to_array("probability")[1].alias("probability")
    )
