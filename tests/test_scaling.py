"""Test distributed windows, ranks, quantiles and connected components against reference implementations."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from spendlake.scaling.components import connected_components
from spendlake.scaling.groups import OrderedGroupWindow, find_hot_keys
from spendlake.scaling.joins import lookup
from spendlake.scaling.quantiles import weighted_quantiles
from spendlake.scaling.ranking import sort_with_row_number
from tests.support import make_df, get_physical_plan, collect_records, settings, values


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame where a third of the rows have a null key and every other key has two rows."""
    return spark.range(num_rows).withColumn(
        "key", when(col("id") % 3 > 0, floor(col("id") / 3))
    )


def test_find_hot_keys_detects_only_skewed_keys(spark):
    skewed_df = make_skewed_df(spark, 120_000)
    assert skewed_df.where(find_hot_keys(skewed_df, ["key"])).count() == 40_000
    assert find_hot_keys(skewed_df, ["id"]) is None
    assert find_hot_keys(skewed_df.where("false"), ["key"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_group_window_matches_native_window(spark, as_on_a_cluster, keys):
    id_col = col("id")
    sparse_col = when(col("id").isin(150, 153, 700), col("id"))
    skewed_df = make_skewed_df(spark, 900)
    actual_df = (
        OrderedGroupWindow.of(skewed_df, keys, ["id"])
        .with_running_sums(running=id_col)
        .with_totals(total=id_col)
        .with_lowest(lowest=-sparse_col)
        .with_first(first=sparse_col)
        .with_latest(latest=sparse_col)
        .with_previous(previous=id_col, previous_rare=sparse_col)
        .with_next(next=id_col)
        .rows()
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed_df.withColumns(
        {
            "running": F.sum(id_col).over(window),
            "total": F.sum(id_col).over(Window.partitionBy(*keys)),
            "lowest": F.min(-sparse_col).over(window),
            "first": first(sparse_col, True).over(window),
            "latest": last(sparse_col, True).over(window),
            "previous": lag(id_col).over(window),
            "previous_rare": lag(sparse_col).over(window),
            "next": lead(id_col).over(window),
        }
    )
    assert collect_records(actual_df, "id") == collect_records(expected_df, "id")


def test_hot_key_is_split_across_partitions(spark, as_on_a_cluster):
    numbered_df = (
        OrderedGroupWindow.of(make_skewed_df(spark, 30_000), ["key"], ["id"])
        .with_running_sums(n=lit(1))
        .rows()
    )
    partition_assignments = (
        numbered_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        partition_assignments[partition_assignments.key.isna()]
        .task.value_counts(normalize=True)
        .max()
        < 0.55
    )


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, as_on_a_cluster):
    skewed_df = make_skewed_df(spark, 200_000).withColumn(
        "payload", sha2(col("id").cast("string"), 256)
    )
    low_skew_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_thresholds):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_and_output_is_sorted(spark, as_on_a_cluster, size):
    numbered_df = sort_with_row_number(
        spark.range(size).repartition(5), [desc("id")], "position"
    )
    assert collect_records(numbered_df) == [
        {"id": size - position, "position": position} for position in range(1, size + 1)
    ]


def test_weighted_quantiles_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)
    groups = {
        "one bin": [(1 + rng.random() / 1e4, rng.choice([0.5, 3])) for _ in range(400)],
        "wide": [
            (rng.choice([0, 1e-300, 1e300, rng.expovariate(1)]), rng.randint(1, 9))
            for _ in range(400)
        ],
        "exact halves": [(0, 1), (2, 1), (3, 1), (4, 1)],
        None: [(7, 0.25)],
    }
    probabilities = {"low": 0.25, "middle": 0.5, "top": 1.0}

    def compute_quantile(points, probability):
        cum_weights = list(accumulate(weight for _, weight in sorted(points)))
        return next(
            value
            for (value, _), cum_weight in zip(sorted(points), cum_weights)
            if cum_weight >= probability * cum_weights[-1]
        )

    points_df = make_df(
        spark,
        [(key, *point) for key, points in groups.items() for point in points],
        "key string, x double, w double",
    )
    actual = values(
        weighted_quantiles(points_df, ["key"], col("x"), col("w"), probabilities),
        "key",
        *probabilities,
    )
    assert set(actual) == {
        (
            key,
            *(
                compute_quantile(points, probability)
                for probability in probabilities.values()
            ),
        )
        for key, points in groups.items()
    }


def test_connected_components_handle_long_chains_and_star_graph(spark, as_on_a_cluster):
    rng = random.Random(0)
    chains = [list(range(-100, 200)), rng.sample(range(200, 500), 300)]
    edges = [edge for nodes in chains for edge in pairwise(nodes)] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    edges_df = make_df(
        spark,
        rng.sample(edges * 2, 2 * len(edges)) + [(2_000, 2_000)],
        "a bigint, b bigint",
    ).repartition(8)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        root_by_node = dict(values(connected_components(edges_df), "node", "root"))
    assert root_by_node == {
        node: min(nodes)
        for nodes in [*chains, range(500, 1_000)]
        for node in nodes
        if node != min(nodes)
    }


def test_plan_size_estimates_stay_bounded_across_iterations(spark, as_on_a_cluster):
    chain_df = spark.range(3_000).select(xxhash64("id"), xxhash64(col("id") + 1))
    components_df = connected_components(chain_df)
    assert values(components_df.groupBy("root").count(), "count") == [(3_000,)]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**7
    )
