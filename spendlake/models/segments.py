"""Cluster campaigns by their spend distribution across channels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from spendlake.functions.measures import row_count, sum_columns
from spendlake.operators.trends import filter_named_campaigns
from spendlake.scaling.joins import lookup
from spendlake.scaling.ranking import sort_with_row_number
from spendlake.workspace import checkpoint

_SHARE_DIGITS = 9


def segment_campaigns(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each campaign with spend a k-means ``segment`` and compute its ``distance`` to the centroid."""
    shares = checkpoint(
        filter_named_campaigns(events)
        .where(col("cost") > 0)
        .groupBy("entity_id", xxhash64("source").alias("channel"))
        .agg(F.sum("cost").alias("channel_cost"))
        .withColumn("cost", F.sum("channel_cost").over(Window.partitionBy("entity_id")))
        .withColumn("share", col("channel_cost") / col("cost"))
    )
    labels = checkpoint(_cluster(shares, num_segments, seed))
    labelled = shares.join(labels, "entity_id")
    sizes = labels.groupBy("segment").agg(row_count("members"))
    centroids = lookup(
        labelled.groupBy("segment", "channel").agg(*sum_columns("share")),
        sizes,
        ["segment"],
    ).select("segment", "channel", (col("share") / col("members")).alias("centre"))
    share, centroid = col("share"), col("centre")
    centroids = centroids.withColumn(
        "centre_square", F.sum(centroid * centroid).over(Window.partitionBy("segment"))
    )
    # Expanding the squared distance avoids needing rows for channels where a campaign has no spend.
    squared_distance = F.max("centre_square") + F.sum(share * (share - 2 * centroid))
    return (
        lookup(labelled, centroids, ["segment", "channel"])
        .groupBy("entity_id", "cost", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def _cluster(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    channel_indices = sort_with_row_number(
        shares.select("channel").distinct(), ["channel"], "axis"
    )
    num_features = channel_indices.count()
    if not num_features:
        return shares.select("entity_id", lit(0).alias("segment"))
    entry = struct(
        (col("axis") - 1).alias("index"), F.round("share", _SHARE_DIGITS).alias("value")
    )
    profiles = checkpoint(
        lookup(shares, channel_indices, ["channel"])
        .groupBy("entity_id")
        .agg(
            _sparse_vector(num_features, sort_array(collect_list(entry))).alias(
                "features"
            )
        )
    )
    # Use one initialization step per segment so that even a profile unique to one campaign is found.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=100,
        predictionCol="segment",
    )
    return kmeans.fit(profiles).transform(profiles).select("entity_id", "segment")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, but a JSON round trip stays in the JVM."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries["index"],
        "values": entries["value"],
    }
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
