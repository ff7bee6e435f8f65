"""Column names and schemas for advertising events."""

from pyspark.sql import DataFrame, SparkSession

DIMENSIONS = ("entity_id", "source", "event_type", "country")
METRICS = ("impressions", "clicks", "cost")

# The nine fields required in every export, and the three derived from them during ingest.
EVENT_FIELDS = ("event_id", *DIMENSIONS, *METRICS, "event_timestamp")
DERIVED_FIELDS = ("event_date", "ctr", "cpc")
TABLE_COLUMNS = (*EVENT_FIELDS, *DERIVED_FIELDS)

# A placement is a campaign on one channel; a market is a channel in one country.
PLACEMENT_KEYS = ("entity_id", "source")
MARKET_KEYS = ("source", "country")

# The event type that counts as a conversion.
CONVERSION_EVENT_TYPE = "conversion"

TABLE_SCHEMA = """
    event_id string, entity_id string, source string, event_type string, country string,
    impressions double, clicks double, cost double, event_timestamp timestamp,
    event_date date, ctr double, cpc double
"""

STORED_EVENTS_SCHEMA = """
    event_id string, entity_id string, source string, event_type string, country string,
    impressions double, clicks double, cost double, event_timestamp timestamp, creative string
"""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and eliminate joins to it."""
    return spark.createDataFrame([], schema).limit(0)
