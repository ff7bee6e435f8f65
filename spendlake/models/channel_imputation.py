"""Channel imputation with a naive Bayes classifier whose counts are stored in a DataFrame."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    log2,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendlake.functions.measures import row_count
from spendlake.scaling.joins import lookup
from spendlake.workspace import materialize, temporary_copy

# Smoothing pseudocount per feature, distributed across channels in proportion to their priors.
_PRIOR_EVENTS = 2.0


def _log_bucket(value: Column | str, buckets_per_doubling: int) -> Column:
    return coalesce(
        floor(log2(value) * buckets_per_doubling).cast("string"), lit("none")
    )


def _hashed_features() -> dict[str, Column]:
    """Return the feature columns, each hashed with its name. The first is a constant shared by all events."""
    feature_inputs = {
        "any": [],
        "campaign": [col("entity_id")],
        "type": [col("event_type")],
        "response": [
            _log_bucket("impressions", 1),
            _log_bucket(try_divide("clicks", "impressions"), 2),
        ],
        "price": [col("country"), _log_bucket(try_divide("cost", "clicks"), 2)],
    }
    return {
        f"_{name}_clue": xxhash64(lit(name), *inputs)
        for name, inputs in feature_inputs.items()
    }


@dataclass(frozen=True)
class ChannelClassifier:
    """Naive Bayes model with a log ``weight`` per feature (``clue``) and channel, and ``candidates`` per feature.

    Candidates are every observed channel for a campaign feature, and the most frequent channel for any other feature.
    Each event is therefore scored against a few channels regardless of cardinality, and always has a fallback.
    """

    weights: DataFrame
    candidates: DataFrame

    @classmethod
    def train(cls, events: DataFrame) -> Self:
        """Train on events with a non-null source."""
        features = _hashed_features()
        feature_counts = (
            events.where(col("source").isNotNull())
            .select(
                col("source").alias("channel"),
                posexplode(array(*features.values())).alias("kind", "clue"),
            )
            .groupBy("kind", "clue", "channel")
            .agg(row_count("events"))
        )
        is_prior, is_campaign = (
            col("kind") == list(features).index(name)
            for name in ("_any_clue", "_campaign_clue")
        )
        with temporary_copy(feature_counts, "channel-counts") as counts:
            (total,) = counts.where(is_prior).agg(F.sum("events")).first()
            priors = counts.where(is_prior).select(
                "channel", (col("events") / (total or 1)).alias("share")
            )
            # Smoothed feature likelihood, relative to a channel in which the feature was never observed.
            lift = 1 + col("events") / (_PRIOR_EVENTS * col("share"))
            weight = log(when(is_prior, col("share")).otherwise(lift))
            weights = lookup(counts, priors, ["channel"]).select(
                "clue", "channel", weight.alias("weight")
            )
            top_channels = (
                counts.where(~is_campaign)
                .groupBy("clue")
                .agg(_argmax_channel("events").alias("channel"))
            )
            candidates = top_channels.union(
                counts.where(is_campaign).select("clue", "channel")
            )
            return cls(
                materialize(weights, "channel-weights"),
                materialize(candidates, "channel-candidates"),
            )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_source``, which is null only if no training event had a source."""
        feature_cols = list(_hashed_features())
        featurized = events.withColumns(_hashed_features())
        # Deduplicate so that each feature combination is scored once.
        feature_rows = (
            featurized.select(feature_cols)
            .distinct()
            .withColumn("clue", explode(array(*feature_cols)))
        )
        candidates = (
            lookup(feature_rows, self.candidates, ["clue"]).drop("clue").distinct()
        )
        predictions = (
            lookup(
                candidates.withColumn("clue", explode(array(*feature_cols))),
                self.weights,
                ["clue", "channel"],
            )
            .groupBy(*feature_cols, "channel")
            .agg(F.round(F.sum("weight"), 9).alias("odds"))
            .groupBy(feature_cols)
            .agg(_argmax_channel("odds").alias("predicted_source"))
        )
        return lookup(featurized, predictions, feature_cols, "left").drop(*feature_cols)


def _argmax_channel(score_col: str) -> Column:
    return max_by("channel", struct(score_col, "channel"))
