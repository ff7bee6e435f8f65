"""Match rejected rows to a subsequent valid row with the same event ID.

A plain join on event ID pairs every rejected row with every valid one, which is infeasible when a
placeholder ID makes up a third of a batch. The arrival-order and time-window conditions are rewritten as
equi-join keys instead, so the cost stays near linear even when delivery times do not follow arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from spendlake.functions.measures import row_count
from spendlake.functions.numbers import floor_divide
from spendlake.functions.timestamps import SECONDS_PER_HOUR, seconds_between
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup
from spendlake.workspace import checkpoint

REPAIR_WINDOW = timedelta(weeks=1)


def find_first_repairs(df: DataFrame, window: timedelta = REPAIR_WINDOW) -> DataFrame:
    """Match each invalid row to the first subsequent valid row with the same ID received within ``window``.

    ``df`` must have ``arrival_id``, ``event_id``, ``received_at`` and ``is_valid``, and is read several
    times. The result has ``repair_arrival_id`` and ``hours_to_repair``, both null if there is no repair.
    """
    is_valid = col("is_valid")
    bucket_keys = ["event_id", "bit", "upper_bits", "period", "part"]
    join_keys = [*bucket_keys, "place"]
    exploded = _explode_by_time_bucket(
        _explode_by_arrival_split(checkpoint(_with_rejection_sequence(df))),
        window // timedelta(microseconds=1),
    )
    # Each join key corresponds to one delivery time; its first valid row is the repair candidate.
    candidate = when(col("arrival_id").isNotNull(), struct("arrival_id", "received_at"))
    first_valid_aggs = [
        F.min(when(is_valid, col(name))).alias(name)
        for name in ("arrival_id", "received_at")
    ]
    bucket_window = OrderedGroupWindow.of(
        exploded.groupBy(join_keys).agg(*first_valid_aggs),
        bucket_keys,
        ["place"],
        key_source=exploded,
    )
    earliest_candidates = (
        bucket_window.with_lowest(offer=candidate).rows().select(*join_keys, "offer")
    )
    repair = F.min("offer")
    return (
        lookup(exploded.where(~is_valid), earliest_candidates, join_keys)
        .groupBy("arrival_id", "event_id", "received_at")
        .agg(
            repair["arrival_id"].alias("repair_arrival_id"),
            (
                seconds_between("received_at", repair["received_at"]) / SECONDS_PER_HOUR
            ).alias("hours_to_repair"),
        )
    )


def _with_rejection_sequence(df: DataFrame) -> DataFrame:
    """Keep rows whose ID has ``rejections`` and add ``number``, the count of earlier rejections for that ID.

    Valid rows with the same number and delivery time are deduplicated, as only the first can be a repair.
    """
    is_valid = col("is_valid")
    is_rejected = (~is_valid).cast("bigint")
    rejection_counts = (
        df.where(~is_valid).groupBy("event_id").agg(row_count("rejections"))
    )
    return (
        OrderedGroupWindow.of(
            lookup(df, rejection_counts, ["event_id"]),
            ["event_id"],
            ["arrival_id"],
            key_source=df,
        )
        .with_running_sums(rejected_so_far=is_rejected)
        .rows()
        .withColumn("number", col("rejected_so_far") - is_rejected)
        .groupBy("event_id", "rejections", "number", "received_at", is_valid)
        .agg(F.min("arrival_id").alias("arrival_id"))
    )


def _explode_by_arrival_split(df: DataFrame) -> DataFrame:
    """Explode rows so a rejected and a valid row share one join key if the valid row is later, and none otherwise.

    A later valid row has a higher ``number``. At the most significant ``bit`` where two numbers differ, the higher
    has a 1 and the lower a 0, and their ``upper_bits`` are equal. An ID with one rejection needs only one key.
    """
    bit = col("bit")
    return (
        df.withColumn("bit", explode(sequence(lit(0), length(F.bin("rejections")) - 1)))
        .where((bit_get("number", bit) == 1) == col("is_valid"))
        .withColumn("upper_bits", call_function("shiftright", col("number"), bit + 1))
    )


def _explode_by_time_bucket(df: DataFrame, window_micros: int) -> DataFrame:
    """Emit two keys per row. Within a key, a valid row is in the window if its ``place`` is <= the rejected row's.

    Time buckets are as long as the window, so a rejected row's window has two parts: the remainder of
    its own bucket (``period``), ordered backwards from the end, and the start of the next bucket.
    """
    micros = unix_micros("received_at")
    bucket = floor_divide(micros, window_micros)
    offset = pmod(micros, lit(window_micros))
    current_bucket_part = lit("rest"), bucket, -offset
    next_bucket_part = lit("start"), bucket - col("is_valid").cast("bigint"), offset
    return df.select(
        "*",
        stack(lit(2), *current_bucket_part, *next_bucket_part).alias(
            "part", "period", "place"
        ),
    )
