"""Derived Parquet tables. Incremental writes are idempotent, so a batch can safely be replayed after a restart."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from spendlake.functions.measures import sum_columns
from spendlake.sources.event_table import read_or_empty
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import (
    recover_interrupted_commits,
    replacing,
    replacing_partitions,
)

MAX_LOG_FOLDERS = 16


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame backed by the new files."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.parquet(str(staging_path))
    return spark.read.schema(rows.schema).parquet(path)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Hash the ``key`` column to a deterministic bucket number in ``[0, num_buckets)``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def select_compaction_candidates(
    partition_dirs: Sequence[HadoopPath],
) -> list[HadoopPath]:
    """Exclude the largest partition while it is larger than the rest combined. Keep at least two, in input order."""
    by_size = sorted((path.size(), index) for index, path in enumerate(partition_dirs))
    while len(by_size) > 2 and by_size[-1][0] > sum(size for size, _ in by_size[:-1]):
        by_size.pop()
    return [partition_dirs[index] for index in sorted(index for _, index in by_size)]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table that adds one partition per batch and periodically compacts small partitions.

    Compaction skips a partition larger than all smaller ones combined, so a row is rewritten roughly once each time
    the table doubles in size. If ``summed_by`` is set, compaction also groups by those columns and sums the rest.
    """

    spark: SparkSession
    path: str
    schema: str
    summed_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows with their batch ID as ``increment``. Aggregated rows carry the latest contributing ID."""
        df = read_or_empty(
            self.spark,
            self.path,
            f"{self.schema}, _merged_from bigint, increment bigint",
        )
        return df.withColumn("increment", coalesce("_merged_from", "increment")).drop(
            "_merged_from"
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows from batches before ``batch_id``. The result is stable across retries of that batch."""
        return self.read().where(col("increment") < batch_id).drop("increment")

    def append_once(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append the batch unless a previous attempt already wrote it, and return its stored rows."""
        partition_dir = f"{self.path}/increment={batch_id}"
        if not HadoopPath.of(self.spark, partition_dir).exists():
            with replacing(self.spark, partition_dir) as staging_path:
                rows.write.parquet(str(staging_path))
        return self.spark.read.schema(self.schema).parquet(partition_dir)

    def piled_up(self, before: int) -> list[HadoopPath]:
        """List the partitions preceding batch ``before`` in order, or none if below the compaction threshold."""
        recover_interrupted_commits(self.spark, self.path)
        table_dir = HadoopPath.of(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("increment="))
            for name in table_dir.entries()
            if name.startswith("increment=")
        ]
        partition_dirs = [
            table_dir / f"increment={batch_id}"
            for batch_id in sorted(batch_ids)
            if batch_id < before
        ]
        return partition_dirs if len(partition_dirs) >= MAX_LOG_FOLDERS else []

    def compact(self, before: int) -> None:
        """Compact the partitions preceding batch ``before``, all of which must be final. Call this before reading."""
        if not (partition_dirs := select_compaction_candidates(self.piled_up(before))):
            return
        reader = self.spark.read.schema(
            f"{self.schema}, _merged_from bigint, increment bigint"
        )
        df = reader.option("basePath", self.path).parquet(*map(str, partition_dirs))
        df = df.withColumn("_merged_from", coalesce("_merged_from", "increment")).drop(
            "increment"
        )
        if self.summed_by:
            measure_cols = df.drop(*self.summed_by, "_merged_from").columns
            df = df.groupBy(*self.summed_by).agg(
                *sum_columns(*measure_cols), F.max("_merged_from").alias("_merged_from")
            )
        with replacing_partitions(
            self.spark, self.path, [path.name for path in partition_dirs]
        ) as staging_path:
            df.hint("rebalance").write.parquet(
                str(staging_path / partition_dirs[-1].name)
            )


@dataclass(frozen=True)
class ResultTable:
    """A plain partitioned Parquet table in which each batch overwrites only the affected partitions.

    A marker file, committed together with those partitions, records that the batch has been applied.
    The partition column must be non-null and low-cardinality, such as a date or a ``hash_bucket`` number.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the table as of the last applied batch."""
        return read_or_empty(self.spark, self.path, self.schema)

    def has_applied(self, batch_id: int | str) -> bool:
        """Return whether the batch has been applied. Writer-only, because it first recovers interrupted commits."""
        recover_interrupted_commits(self.spark, self.path)
        return (HadoopPath.of(self.spark, self.path) / self._marker(batch_id)).exists()

    def partitions_of(self, rows: DataFrame) -> list[date | int]:
        """Return the distinct partition values in ``rows``."""
        return [value for (value,) in rows.select(self.partition).distinct().collect()]

    def revise(
        self,
        batch_id: int | str,
        partition_values: Collection[date | int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with ``transform`` applied to their current rows, once per batch."""
        if self.has_applied(batch_id):
            return
        updated_df = transform(
            self.read().where(col(self.partition).isin(list(partition_values)))
        )
        superseded = [f"{self.partition}={value}" for value in partition_values]
        with replacing_partitions(self.spark, self.path, superseded) as staging_path:
            updated_df.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            ).parquet(str(staging_path))
            (staging_path / self._marker(batch_id)).write_text("")

    def add_to_totals(
        self, batch_id: int | str, deltas_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Upsert ``deltas_df`` on the partition column and ``keys``, adding its other columns to the stored totals."""
        if self.has_applied(batch_id):
            return
        group_cols = [self.partition, *keys]
        sum_exprs = sum_columns(
            *(name for name in deltas_df.columns if name not in group_cols)
        )
        self.revise(
            batch_id,
            self.partitions_of(deltas_df),
            lambda current_df: current_df.unionByName(deltas_df)
            .groupBy(group_cols)
            .agg(*sum_exprs),
        )

    @staticmethod
    def _marker(batch_id: int | str) -> str:
        return f"_applied_{batch_id}"
