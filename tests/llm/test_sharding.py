"""Tests for k-d tree sharding: balance, locality and contiguous slots."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, octet_length, when

from spendlake.llm.sharding import KdTree, with_slots, write_shards
from tests.llm.support import assert_extra_columns_unchanged
from tests.support import make_df, values

SCHEMA = "doc_id bigint, x double, y double, size bigint"


def test_splits_widest_dimension_at_weighted_median(spark):
    df = make_df(
        spark,
        [(1, 0, 0, 30), (2, 1, 9, 30), (3, 2, 4, 10), (4, 3, 5, 20), (5, 9, 4, 30)],
        SCHEMA,
    )
    tree = KdTree.fit(df, ["x", "y"], "size", target_bytes=30)
    assert values(tree.assign(df), "doc_id", "shard") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 3),
    ]


def test_shards_are_balanced_and_disjoint_with_contiguous_slots(
    spark, as_on_a_cluster, tmp_path
):
    rng = random.Random(0)
    points = [
        (n, rng.gauss(0, 1), rng.expovariate(1), rng.randint(1, 100))
        for n in range(5_000)
    ]
    df = make_df(spark, points, SCHEMA)
    target_size = sum(point[3] for point in points) / 5
    tree = KdTree.fit(df, ["x", "y"], "size", shards=5)
    rows_by_shard = defaultdict(list)
    for shard, *row in values(
        with_slots(tree.assign(df)), "shard", "slot", "size", "x", "y"
    ):
        rows_by_shard[shard].append(row)
    bounding_boxes = []
    for shard_rows in rows_by_shard.values():
        slots, sizes, *axes = zip(*shard_rows)
        assert slots == tuple(range(len(shard_rows))) and sum(sizes) == pytest.approx(
            target_size, rel=0.015
        )
        bounding_boxes.append([(min(axis), max(axis)) for axis in axes])
    assert sorted(rows_by_shard) == list(range(5))
    for box_a, box_b in combinations(bounding_boxes, 2):
        assert any(
            min(a[1], b[1]) < max(a[0], b[0]) + 1e-5 for a, b in zip(box_a, box_b)
        )

    write_shards(df, tree, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 5


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    df = make_df(
        spark,
        [(n, 0 if n % 2 else n // 4, None, 10) for n in range(4_000)]
        + [(-1, 5, None, 50)],
        SCHEMA,
    )
    assigned = values(
        KdTree.fit(df, ["x", "y"], "size", shards=4).assign(df), "x", "shard"
    )
    assert all(
        count == pytest.approx(1_000, rel=0.02)
        for count in Counter(shard for _, shard in assigned).values()
    )
    assert [
        x
        for x, n_shards in Counter(x for x, _ in set(assigned)).items()
        if n_shards > 1
    ] == [0]


def test_handles_edge_case_rows(odd_docs, no_docs):
    dimensions = [
        "lang",
        "n_chars",
        when(col("doc_id") > 4, float("nan")).otherwise(float("inf")),
    ]
    tree = KdTree.fit(odd_docs, dimensions, octet_length("text"), shards=4)
    sharded_df = with_slots(tree.assign(odd_docs.withColumn("shard", lit("replaced"))))
    shard_slots = values(sharded_df, "shard", "slot")
    assert len(set(shard_slots)) == odd_docs.count() and {
        shard for shard, _ in shard_slots
    } <= set(range(4))
    assert_extra_columns_unchanged(sharded_df)
    assert with_slots(
        KdTree.fit(no_docs, dimensions, "n_chars", target_bytes=10).assign(no_docs)
    ).isEmpty()
    with pytest.raises(ValueError, match="target_bytes or shards"):
        KdTree.fit(odd_docs, dimensions, "n_chars")
