"""Score valid events for signs of bot traffic or click fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, sqrt, when

from spendlake.functions.numbers import safe_divide
from spendlake.models.event_rates import predict_ctr
from spendlake.operators.anomalies import mark_repeats
from spendlake.scaling.joins import lookup
from spendlake.schema import EVENT_FIELDS, METRICS, PLACEMENT_KEYS
from spendlake.workspace import materialize

# Approximate relative dispersion of legitimate CTRs around their expected value, beyond Poisson noise.
_BASELINE_DISPERSION = 0.3

# Cap a campaign's expected CTR at this multiple of its channel's CTR. Otherwise a campaign with only bot traffic
# would set its own baseline.
_MAX_CHANNEL_CTR_RATIO = 5.0

# The z-score that maps to a score of 0.5, and the z-score penalty added for a near-duplicate event.
_SCORE_MIDPOINT = 4.0
_REPEAT_PENALTY = 2.5


def score_traffic(events: DataFrame, ctr_model_path: str) -> DataFrame:
    """Assign each event with clicks a ``score`` from 0 to 1, setting ``is_suspicious`` at 0.5 or above.

    ``click_excess`` is the z-score of observed clicks against the CTR model's prediction, after a
    variance-stabilizing transform. ``is_repeat`` flags an event that duplicates another's values within
    seconds. A repeat alone is not suspicious, but it lowers the detection threshold.
    """
    expected = col("expected_clicks")
    residual = _anscombe_transform(col("clicks")) - _anscombe_transform(expected)
    z_score = residual / sqrt(1 + _BASELINE_DISPERSION**2 * expected)
    logit = (
        col("click_excess")
        + when(col("is_repeat"), _REPEAT_PENALTY).otherwise(0.0)
        - _SCORE_MIDPOINT
    )
    clicked = events.where(col("clicks") > 0).select(*EVENT_FIELDS)
    channel_ctr = safe_divide(F.sum("clicks"), F.sum("impressions"))
    ctr_caps = events.groupBy("source").agg(
        (channel_ctr * _MAX_CHANNEL_CTR_RATIO).alias("ceiling")
    )
    return (
        lookup(
            predict_ctr(mark_repeats(clicked), ctr_model_path),
            materialize(ctr_caps, "ctr-ceilings"),
            ["source"],
        )
        .select(
            "event_id",
            *PLACEMENT_KEYS,
            *METRICS,
            (col("impressions") * least("predicted_ctr", "ceiling")).alias(
                "expected_clicks"
            ),
            col("first_event_id").isNotNull().alias("is_repeat"),
        )
        .withColumn("click_excess", z_score)
        .withColumns({"score": 1 / (1 + exp(-logit)), "is_suspicious": logit >= 0})
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of a Poisson count at about 1."""
    return 2 * sqrt(count + 3 / 8)
