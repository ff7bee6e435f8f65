"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spendlake.sources.dataset import resolve_table_path
from spendlake.sources.location import HadoopPath

_MIN_SPLIT_BYTES = 4 << 20
_NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A table too small for Spark to split across all cores is repartitioned; a larger one is read without a shuffle.
    """
    path = resolve_table_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    documents_df = spark.read.parquet(path)
    is_small = HadoopPath.of(spark, path).size() < num_cores * _MIN_SPLIT_BYTES
    return documents_df.repartition(num_cores, "doc_id") if is_small else documents_df


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and quality ``label`` (1 for good) for labelled documents outside the holdout set."""
    labels_df = spark.read.parquet(resolve_table_path(data_dir, "labels"))
    return labels_df.where(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
