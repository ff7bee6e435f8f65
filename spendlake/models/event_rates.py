"""Event-level models for click-through rate, conversion probability and cost."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit, log2, when

from spendlake.functions.timestamps import utc_hour, utc_midnight
from spendlake.models.factor_model import FactorModel, Term
from spendlake.operators.validation import flag_valid_rows
from spendlake.schema import CONVERSION_EVENT_TYPE, PLACEMENT_KEYS

# Priors are in units of the outcome: clicks, conversions and cost.
_CTR_TERMS = (
    Term(("source",), 5),
    Term(("entity_id",), 20),
    Term(("hour",), 200),
    Term(PLACEMENT_KEYS, 100),
)
_CONVERSION_TERMS = (
    Term(("click_band",), 5),
    Term(("source",), 20),
    Term(("entity_id",), 5),
)
_COST_TERMS = (
    Term(("source", "has_clicks"), 20),
    Term(("country",), 100),
    Term(("entity_id",), 100),
)


def is_before_date(cutoff_date: date) -> Column:
    """Return true for events before the UTC date. Typically used to split training and scoring data."""
    return col("event_timestamp") < utc_midnight(cutoff_date)


def _prepare_ctr_features(events: DataFrame) -> DataFrame:
    return events.where(col("impressions") > 0).withColumn(
        "hour", utc_hour("event_timestamp")
    )


def train_ctr_model(events: DataFrame, path: str) -> None:
    """Train and save a model of clicks per impression by channel, campaign and hour of day."""
    examples = _prepare_ctr_features(events).withColumns(
        {"outcome": col("clicks"), "exposure": col("impressions")}
    )
    FactorModel.train(examples, _CTR_TERMS, path)


def predict_ctr(events: DataFrame, path: str) -> DataFrame:
    """Return the events that have impressions, with ``predicted_ctr`` from the saved model."""
    scored = FactorModel.load(events.sparkSession, path).with_rate(
        _prepare_ctr_features(events)
    )
    return scored.select(
        *events.columns, least("rate", lit(1.0)).alias("predicted_ctr")
    )


def _with_conversion_features(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "is_conversion": col("event_type") == CONVERSION_EVENT_TYPE,
            "click_band": floor(log2(col("clicks") + 1)),
        }
    )


def train_conversion_model(events: DataFrame, path: str) -> None:
    """Train and save a conversion rate model by click volume, channel and campaign, skipping null event types."""
    labelled = _with_conversion_features(events).where(col("is_conversion").isNotNull())
    examples = labelled.withColumns(
        {"outcome": col("is_conversion").cast("int"), "exposure": lit(1)}
    )
    FactorModel.train(examples, _CONVERSION_TERMS, path)


def predict_conversions(events: DataFrame, path: str) -> DataFrame:
    """Return each event's predicted conversion ``probability`` and its ``is_conversion`` label."""
    scored = FactorModel.load(events.sparkSession, path).with_rate(
        _with_conversion_features(events)
    )
    return scored.select(
        "event_id", "is_conversion", least("rate", lit(1.0)).alias("probability")
    )


def _with_billed_units(events: DataFrame) -> DataFrame:
    """Add ``has_clicks`` and set ``exposure`` to the billed units: the click count, or 1 if there are no clicks."""
    has_clicks = col("clicks") > 0
    return events.withColumns(
        {
            "has_clicks": has_clicks,
            "exposure": when(has_clicks, col("clicks")).otherwise(1),
        }
    )


def train_cost_model(events: DataFrame, path: str) -> None:
    """Train and save a model of cost per click (or per event without clicks) by channel, country and campaign."""
    FactorModel.train(
        _with_billed_units(events).withColumn("outcome", col("cost")), _COST_TERMS, path
    )


def estimate_costs(raw_events: DataFrame, path: str) -> DataFrame:
    """Estimate costs for raw rows that fail validation only on cost, and for valid rows as a comparison."""
    validated = flag_valid_rows(raw_events)
    is_valid_ignoring_cost = (
        col("event_id").isNotNull()
        & col("event_timestamp").isNotNull()
        & col("clicks").between(0, col("impressions"))
    )
    scored = FactorModel.load(raw_events.sparkSession, path).with_rate(
        _with_billed_units(validated.where(is_valid_ignoring_cost))
    )
    return scored.select(
        "arrival_id",
        when(col("is_valid"), col("cost")).alias("reported_cost"),
        (col("rate") * col("exposure")).alias("estimated_cost"),
    )
