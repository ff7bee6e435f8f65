"""Decomposition of the click-through rate into campaign, channel and country factors.

Iterative proportional fitting rescales one dimension's factors at a time until fitted clicks match observed
clicks for every dimension value. This is the maximum-likelihood fit of a Poisson model.

All factors stay in DataFrames. Each campaign factor can be derived from its own cells and the market factors, so only
market state is carried between iterations. Iterations are extrapolated with Anderson acceleration, and only its few
mixing weights are solved outside Spark.
"""

from functools import reduce
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_and,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from spendlake.functions.measures import sum_columns
from spendlake.functions.numbers import safe_divide
from spendlake.scaling.joins import lookup
from spendlake.schema import MARKET_KEYS
from spendlake.workspace import Materializer, checkpoint, scratch_space

# A dimension value has converged when its error in clicks is within the larger of these two tolerances.
RELATIVE_TOLERANCE = 0.0009
ABSOLUTE_TOLERANCE = 0.045

_DIMENSIONS = ("entity_id", *MARKET_KEYS)
_MAX_ITERATIONS = 2_000
_EXTRAPOLATION_DEPTH = 6
_MAX_LOG_STEP = 1.0


def fit_ctr_factors(events: DataFrame) -> DataFrame:
    """Fit one ``factor`` per campaign, channel and country, whose product is the fitted click-through rate.

    Campaign and country factors have an impression-weighted mean of 1, so channel factors can be read as rates.
    """
    with_impressions = events.where(col("impressions") > 0)
    with scratch_space(events.sparkSession, "ctr-factors") as materialize:
        cells = materialize(
            with_impressions.groupBy(*_DIMENSIONS).agg(
                *sum_columns("impressions", "clicks")
            )
        )
        return _normalize_factors(
            _with_factors(cells, _fit_market_factors(cells, materialize))
        )


def _factor_column_name(dimension: str) -> str:
    return f"{dimension}_factor"


def _sum_over_dimension(measure: Column | str, dimension: str) -> Column:
    return F.sum(measure).over(Window.partitionBy(dimension))


def _rescale_factors(cells: DataFrame, dimension: str) -> DataFrame:
    """Rescale one dimension's factors so that fitted clicks equal observed clicks for each of its values."""
    correction = safe_divide(
        _sum_over_dimension("clicks", dimension),
        _sum_over_dimension(_fitted_clicks(), dimension),
    )
    return cells.withColumn(
        _factor_column_name(dimension), col(_factor_column_name(dimension)) * correction
    )


def _fitted_clicks() -> Column:
    return prod(
        (col(_factor_column_name(dimension)) for dimension in _DIMENSIONS),
        start=col("impressions"),
    )


def _aggregate_by_dimension_value(cells: DataFrame) -> DataFrame:
    stack_args = [
        arg
        for name in _DIMENSIONS
        for arg in (lit(name), col(name), col(_factor_column_name(name)))
    ]
    return (
        cells.select(
            "*",
            stack(lit(len(_DIMENSIONS)), *stack_args).alias(
                "dimension", "dimension_value", "factor"
            ),
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            *sum_columns("impressions", "clicks"),
            F.max("factor").alias("factor"),
            F.sum(_fitted_clicks()).alias("fitted"),
        )
    )


def _with_factors(cells: DataFrame, markets: DataFrame) -> DataFrame:
    """Join the channel and country factors onto the cells, then fit the campaign factors given those."""
    joined = lookup(
        cells,
        markets.select(*MARKET_KEYS, *map(_factor_column_name, MARKET_KEYS)),
        MARKET_KEYS,
    )
    return _rescale_factors(
        joined.withColumn(_factor_column_name("entity_id"), lit(1.0)), "entity_id"
    )


def _fit_market_factors(cells: DataFrame, materialize: Materializer) -> DataFrame:
    """Fit the channel and country factors, iterating until all three dimensions converge."""
    initial = cells.groupBy(*MARKET_KEYS).agg(*sum_columns("impressions", "clicks"))
    initial = initial.withColumns(
        {_factor_column_name(dimension): lit(1.0) for dimension in _DIMENSIONS}
    )
    empty_history = array().cast(
        "array<struct<source: double, country: double, step: double>>"
    )
    markets = materialize(
        reduce(_rescale_factors, MARKET_KEYS, initial).withColumn(
            "history", empty_history
        )
    )
    if markets.isEmpty():
        return markets
    for iteration in range(1, _MAX_ITERATIONS):
        lags = range(min(iteration, _EXTRAPOLATION_DEPTH))
        products_sql = ", ".join(
            f"sum(history[{i}].step * history[{j}].step)" for i in lags for j in lags
        )
        observation = Observation()
        metrics = bool_and("had_fit").alias("had_fit"), expr(
            f"array({products_sql})"
        ).alias("products")
        updated_markets = materialize(
            _run_iteration(cells, markets).observe(observation, *metrics)
        )
        if observation.get["had_fit"]:
            return markets
        markets = _extrapolate_factors(
            updated_markets, np.reshape(observation.get["products"], (len(lags), -1))
        )
    raise ArithmeticError(f"The factors did not settle in {_MAX_ITERATIONS} passes")


def _run_iteration(cells: DataFrame, markets: DataFrame) -> DataFrame:
    """Run one iteration and prepend the result to ``history``. ``had_fit`` flags markets that had already converged."""

    def has_converged(dimension: str) -> Column:
        clicks = _sum_over_dimension("clicks", dimension)
        tolerance = greatest(clicks * RELATIVE_TOLERANCE, lit(ABSOLUTE_TOLERANCE))
        return (
            F.abs(_sum_over_dimension(_fitted_clicks(), dimension) - clicks)
            <= tolerance
        )

    campaign_factor_col = _factor_column_name("entity_id")
    mean_factor = (
        F.sum(col(campaign_factor_col) * col("impressions")) / F.sum("impressions")
    ).alias(campaign_factor_col)
    joined = lookup(
        _with_factors(cells, markets).groupBy(*MARKET_KEYS).agg(mean_factor),
        markets.drop(campaign_factor_col),
        MARKET_KEYS,
    )
    log_factors = {
        dimension: F.log(_factor_column_name(dimension)) for dimension in MARKET_KEYS
    }
    before_update = joined.withColumns(
        {
            "had_fit": has_converged("country") & has_converged("source"),
            "log_rate": sum(log_factors.values()),
        }
    )
    step = coalesce(
        (sum(log_factors.values()) - col("log_rate")) * sqrt("clicks"), lit(0.0)
    )
    history_entry = struct(
        *(log.alias(dimension) for dimension, log in log_factors.items()),
        step.alias("step"),
    )
    history = F.slice(array_prepend("history", history_entry), 1, _EXTRAPOLATION_DEPTH)
    return reduce(_rescale_factors, MARKET_KEYS, before_update).withColumn(
        "history", history
    )


def _extrapolate_factors(markets: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Take a clipped Anderson step toward the combination of recent log factors that minimizes the residual."""
    ridge = np.eye(len(gram_matrix)) * (1e-10 * gram_matrix[0, 0] + 1e-30)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    for dimension in MARKET_KEYS:
        log_factors = col("history")[dimension]
        step = (
            sum(
                log_factors[lag] * float(weight)
                for lag, weight in enumerate(weights / weights.sum())
            )
            - log_factors[0]
        )
        clipped_step = least(greatest(step, lit(-_MAX_LOG_STEP)), lit(_MAX_LOG_STEP))
        markets = markets.withColumn(
            _factor_column_name(dimension),
            col(_factor_column_name(dimension)) * exp(clipped_step),
        )
    return markets


def _normalize_factors(cells: DataFrame) -> DataFrame:
    factors = checkpoint(_aggregate_by_dimension_value(cells).drop("fitted"))
    weighted_mean = F.sum(col("factor") * col("impressions")) / F.sum("impressions")
    means = dict(factors.groupBy("dimension").agg(weighted_mean).collect())
    campaign_mean = means.get("entity_id") or 1.0
    country_mean = means.get("country") or 1.0
    dimension = col("dimension")
    scale = when(dimension == "entity_id", 1 / campaign_mean).when(
        dimension == "country", 1 / country_mean
    )
    return factors.withColumn(
        "factor", col("factor") * scale.otherwise(campaign_mean * country_mean)
    )
