"""A persistent index of event IDs that supports lookups without a full scan."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators.id_filter import (
    FILTER_SCHEMA,
    build_id_filter,
    filter_candidate_rows,
)
from spendlake.schema import create_empty_df
from spendlake.sources.location import HadoopPath
from spendlake.sources.result_tables import hash_bucket

IDS_PER_BUCKET = 1_000_000

_ID_SCHEMA = "event_id string"


@dataclass(frozen=True)
class IdIndex:
    """Event IDs stored in sorted Parquet buckets of about ``IDS_PER_BUCKET``, with a Bloom filter for bucket pruning.

    A lookup reads the filter (two bytes per ID), then only the buckets of the IDs that pass it. A single-bucket
    index has no filter, because scanning the bucket is faster than pruning it.
    """

    spark: SparkSession
    folder: HadoopPath

    @classmethod
    def write(cls, events: DataFrame, index_dir: HadoopPath) -> Self:
        """Write an index of the IDs in ``events`` to a new directory."""
        num_events = events.count()
        num_buckets = max(math.ceil(num_events / IDS_PER_BUCKET), 1)
        ids_df = events.select(
            "event_id", hash_bucket("event_id", num_buckets).alias("bucket")
        )
        sorted_df = ids_df.repartition("bucket").sortWithinPartitions(
            "bucket", "event_id"
        )
        sorted_df.write.partitionBy("bucket").parquet(str(index_dir / "ids"))
        if num_buckets > 1:
            build_id_filter(ids_df, num_events).write.parquet(str(index_dir / "filter"))
        (index_dir / "buckets").write_text(str(num_buckets))
        return cls(events.sparkSession, index_dir)

    def ids(self) -> DataFrame:
        """Return every ``event_id`` in the index."""
        return self._read([self.folder / "ids"])

    def candidates(self, batch_df: DataFrame) -> DataFrame:
        """Return every ``event_id`` in the buckets that may match the batch, a superset of the actual matches."""
        if (num_buckets := int((self.folder / "buckets").read_text())) == 1:
            return self.ids()
        bloom_filter_df = self.spark.read.schema(FILTER_SCHEMA).parquet(
            str(self.folder / "filter")
        )
        candidate_buckets = (
            filter_candidate_rows(batch_df.select("event_id"), bloom_filter_df)
            .select(hash_bucket("event_id", num_buckets))
            .distinct()
            .collect()
        )
        bucket_paths = (
            self.folder / f"ids/bucket={bucket}" for (bucket,) in candidate_buckets
        )
        return self._read([path for path in bucket_paths if path.exists()])

    def _read(self, paths: list[HadoopPath]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, _ID_SCHEMA)
        return self.spark.read.schema(_ID_SCHEMA).parquet(
            *map(str, paths), recursiveFileLookup=True
        )
