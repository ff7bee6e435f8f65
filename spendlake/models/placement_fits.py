"""Closed-form model fits per campaign and channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from spendlake.operators.metrics import placement_sums
from spendlake.operators.trends import daily_placement_totals
from spendlake.scaling.joins import lookup
from spendlake.schema import PLACEMENT_KEYS

# CTR variance, log-spend variance and slope magnitude below these thresholds are treated as zero.
_MIN_CTR_VARIANCE = 1e-12
_MIN_SPEND_VARIANCE = 1e-6
_MIN_ELASTICITY = 1e-9


def compute_smoothed_ctr(events: DataFrame) -> DataFrame:
    """Shrink click-through rates toward the channel mean, with stronger shrinkage for fewer impressions.

    The beta prior is fitted to the CTRs of the channel's campaigns by the method of moments.
    """
    observed_rates = (
        placement_sums(events)
        .where(col("impressions") > 0)
        .select(
            *PLACEMENT_KEYS,
            "impressions",
            "clicks",
            try_divide("clicks", "impressions").alias("ctr"),
        )
    )
    mean, variance = avg("ctr"), var_pop("ctr")
    estimated_strength = when(
        variance >= _MIN_CTR_VARIANCE, try_divide(mean * (1 - mean), variance) - 1
    )
    priors = observed_rates.groupBy("source").agg(
        mean.alias("prior_ctr"),
        greatest(estimated_strength, lit(1.0)).alias("prior_strength"),
    )
    strength = col("prior_strength")
    smoothed_ctr = (col("clicks") + col("prior_ctr") * strength) / (
        col("impressions") + strength
    )
    return lookup(observed_rates, priors, ["source"]).withColumn(
        "smoothed_ctr", smoothed_ctr
    )


def fit_response_curves(events: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit the power law ``clicks = scale * cost ** elasticity`` to daily totals by log-log least squares."""
    log_clicks = log("clicks")
    log_cost = log("cost")
    slope = col("slope")
    return (
        daily_placement_totals(events)
        .where((col("clicks") > 0) & (col("cost") > 0))
        .groupBy(*PLACEMENT_KEYS)
        .agg(
            count("event_date").cast("int").alias("fitted_days"),
            var_pop(log_cost).alias("variance"),
            regr_slope(log_clicks, log_cost).alias("slope"),
            exp(regr_intercept(log_clicks, log_cost)).alias("scale"),
        )
        .where(
            (col("fitted_days") >= min_days) & (col("variance") > _MIN_SPEND_VARIANCE)
        )
        .select(
            *PLACEMENT_KEYS,
            "fitted_days",
            when(F.abs(slope) < _MIN_ELASTICITY, 0.0)
            .otherwise(slope)
            .alias("elasticity"),
            "scale",
        )
    )
