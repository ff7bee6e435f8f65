"""A distributed Bloom filter of event IDs, stored as a DataFrame so it can exceed a single machine's memory.

Each row is a block of eight 64-bit words. An ID hashes to one block and sets one bit in each of its words
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with an aggregation
and probed with a join. At two bytes per ID, the false positive rate is about 0.1%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

_IDS_PER_BLOCK = 32
_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(8))
_BIT_INDEX_WIDTH = 6

FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("_block", *_WORD_COLUMNS, "_blocks")
)


def _hash_columns(num_blocks: Column) -> dict[str, Column]:
    event_id = col("event_id").cast("string")
    return {
        "_block": pmod(xxhash64(event_id), num_blocks),
        "_picks": xxhash64(lit("bits"), event_id),
    }


def _bit_masks() -> dict[str, Column]:
    shifts = range(0, len(_WORD_COLUMNS) * _BIT_INDEX_WIDTH, _BIT_INDEX_WIDTH)
    return {
        word: expr(f"1L << int((_picks >>> {shift}) & 63)")
        for word, shift in zip(_WORD_COLUMNS, shifts)
    }


def build_id_filter(unique_ids: DataFrame, capacity: int | None = None) -> DataFrame:
    """Build a Bloom filter sized for ``capacity`` IDs, defaulting to the input row count.

    Only hashes are shuffled, deduplicated per task, so duplicate IDs are harmless if ``capacity`` is given.
    """
    num_ids = unique_ids.count() if capacity is None else capacity
    num_blocks = lit(max(1, math.ceil(num_ids / _IDS_PER_BLOCK))).cast("bigint")
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    block_hashes = (
        unique_ids.withColumns(_hash_columns(num_blocks))
        .groupBy("_block")
        .agg(collect_set("_picks").alias("_picks"))
    )
    hashes = block_hashes.withColumn("_picks", explode("_picks"))
    return hashes.groupBy("_block").agg(*word_aggs).withColumn("_blocks", num_blocks)


def flag_candidate_ids(
    df: DataFrame, id_filter: DataFrame, flag_column: str = "maybe_stored"
) -> DataFrame:
    """Add ``flag_column``: false if the ID is definitely not in the filter, true if it needs an exact check."""
    return _probe_filter(df, id_filter, "left", flag_column)


def filter_candidate_rows(df: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Return rows whose ID may be in the filter. Uses an inner join so Spark can broadcast either side."""
    return (
        _probe_filter(df, id_filter, "inner", "maybe_stored")
        .where("maybe_stored")
        .drop("maybe_stored")
    )


def _probe_filter(
    df: DataFrame, id_filter: DataFrame, how: str, flag_column: str
) -> DataFrame:
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items())
    )
    return (
        df.withColumns(_hash_columns(id_filter.agg(F.max("_blocks")).scalar()))
        .join(id_filter, "_block", how)
        .withColumn(flag_column, coalesce(all_bits_set, lit(False)))
        .drop("_picks", *id_filter.columns)
    )
