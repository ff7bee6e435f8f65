"""Null-safe, skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if they are within the limit. Otherwise joins shuffle as usual."""
    return (
        broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df
    )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` using null-safe equality on the join keys.

    No join strategy is forced. Spark broadcasts ``lookup_df`` only if it turns out to be small, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle. A plain join
    to an aggregate on the same keys does not meet that requirement, but a null-safe join does.

    Spark learns an aggregate's size only after it starts shuffling both sides. To avoid shuffling a large
    ``rows`` DataFrame, call ``materialize`` on ``lookup_df`` first if it is likely to be small.
    """
    key_aliases = {key: f"_fact_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
