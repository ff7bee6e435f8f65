"""Generate deterministic sample events for demos and load tests.

Every value is derived from a hash of the row ID and the seed, so the output is independent of
partitioning and retried tasks produce identical rows.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from spendlake.functions.numbers import round_money
from spendlake.functions.timestamps import (
    SECONDS_PER_DAY,
    format_iso_timestamp,
    utc_midnight,
)
from spendlake.schema import EVENT_FIELDS

DEFAULT_ROWS = 1_000
DEFAULT_SEED = 42

# Sample data parameters: channels, countries, event type distribution, value ranges and date range.
SOURCES = ("programmatic", "social", "search", "direct")
COUNTRIES = ("AT", "DE", "CH", "CZ", "IT", "SI")
EVENT_TYPE_PERCENT = {"view": 70, "click": 25, "conversion": 5}
NUM_CAMPAIGNS = 50
MAX_IMPRESSIONS = 999
MAX_CPC = 25
START_DATE = date(2025, 1, 1)
NUM_DAYS = 30


class UniformSampler:
    """A hash-based uniform sampler that draws an independent value for each row and salt."""

    def __init__(self, row_key: Column, seed: int):
        self._row_key = row_key
        self._seed = seed

    def integer_below(self, salt: str, upper_bound: Column | int) -> Column:
        return pmod(
            xxhash64(self._row_key, lit(self._seed), lit(salt)), lit(upper_bound)
        )

    def fraction(self, salt: str) -> Column:
        """Return a uniformly distributed value in ``[0, 1)``."""
        return self.integer_below(salt, 2**53) / 2**53

    def choice(self, salt: str, weights: Mapping[str, int]) -> Column:
        draw = self.integer_below(salt, sum(weights.values()))
        return coalesce(
            *(
                when(draw < cum_weight, value)
                for value, cum_weight in zip(weights, accumulate(weights.values()))
            )
        )


def sample_events(
    spark: SparkSession, num_rows: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate valid events with unique IDs and the nine export columns."""
    if num_rows < 0:
        raise ValueError("rows must not be negative")
    return with_sample_values(spark.range(num_rows), "id", seed).select(*EVENT_FIELDS)


def with_sample_values(
    df: DataFrame, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Populate the nine event fields with sample values derived from ``id_col`` and ``seed``."""
    sampler = UniformSampler(col(id_col), seed)
    epoch_seconds = unix_seconds(utc_midnight(START_DATE)) + sampler.integer_below(
        "second", NUM_DAYS * SECONDS_PER_DAY
    )
    return (
        df.withColumn(
            "impressions", sampler.integer_below("impressions", MAX_IMPRESSIONS + 1)
        )
        .withColumn("clicks", sampler.integer_below("clicks", col("impressions") + 1))
        .withColumns(
            {
                "event_id": format_string("evt_%06d", id_col),
                "entity_id": format_string(
                    "entity_%03d", sampler.integer_below("campaign", NUM_CAMPAIGNS) + 1
                ),
                "source": sampler.choice("source", dict.fromkeys(SOURCES, 1)),
                "event_type": sampler.choice("event_type", EVENT_TYPE_PERCENT),
                "country": sampler.choice("country", dict.fromkeys(COUNTRIES, 1)),
                "cost": round_money(
                    sampler.fraction("price") * MAX_CPC * greatest("clicks", lit(1))
                ),
                "event_timestamp": format_iso_timestamp(
                    timestamp_seconds(epoch_seconds)
                ),
            }
        )
    )
