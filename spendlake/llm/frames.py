"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, transform

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often array functions reference it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unique_column_name(df, "record")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Add ``lookup_df.value`` as ``output_col`` using a null-safe join on ``lookup_df.key``, which must be unique."""
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    renamed = lookup_df.select(col("key").alias(key_col), col("value").alias(value_col))
    joined = df.join(renamed, key.eqNullSafe(col(key_col)), how)
    return joined.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to bigint, replacing null and negative values with 0."""
    return greatest(count, lit(0)).cast("bigint")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
