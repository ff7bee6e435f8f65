"""Lossless CSV reads and writes that preserve whitespace, quotes, backslashes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlake.sources.publish import replacing

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Overwrite ``path`` with CSV files, optionally partitioned by ``partition_col``.

    An unpartitioned write of an empty DataFrame produces a header-only file.
    """
    writer = (
        df.write
        if partition_col is None
        else df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    )
    with replacing(df.sparkSession, path) as staging_path:
        writer.options(**_CSV_OPTIONS).csv(str(staging_path))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output, as strings unless a schema is given. Empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path, schema=schema)
