"""Find the events at which a campaign's cumulative spend reaches a milestone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from spendlake.functions.numbers import constant_array, round_money
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup

# Powers of ten from 100 up to the largest that fits in a bigint.
MILESTONES = tuple(10**exponent for exponent in range(2, 19))

_ONE_CENT = 0.01


def find_reached_milestones(events: DataFrame, opening_costs: DataFrame) -> DataFrame:
    """Return the first event, by arrival, at which each campaign's spend, rounded to cents, reaches each milestone.

    Spend accumulates from the campaign's ``cost`` in ``opening_costs``, or from 0. If the opening cost is less
    than half a cent below a milestone, it was already reached after rounding but is reported at the first event.
    """
    running_cost = col("running_cost")
    milestone = col("milestone")
    previous_cost = running_cost - col("cost")
    running_totals = (
        OrderedGroupWindow.of(
            events.select("entity_id", "arrival_id", "event_id", "cost"),
            ["entity_id"],
            ["arrival_id"],
        )
        .with_running_sums(added=col("cost"))
        .rows()
    )

    def is_candidate(threshold: Column) -> Column:
        return (previous_cost < threshold) & (threshold <= running_cost + _ONE_CENT)

    return (
        lookup(
            running_totals,
            opening_costs.select("entity_id", col("cost").alias("opening")),
            ["entity_id"],
            "left",
        )
        .withColumn("running_cost", coalesce("opening", lit(0.0)) + col("added"))
        .withColumn(
            "milestone",
            explode(F.filter(constant_array(MILESTONES, "bigint"), is_candidate)),
        )
        .where(round_money(running_cost) >= milestone)
        .groupBy("entity_id", milestone)
        .agg(F.min(struct("arrival_id", "event_id", running_cost)).alias("first"))
        .select("entity_id", milestone, "first.*")
    )
