"""Tests for campaign metrics, lookups, the summary and their supported input files."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from spendlake.jobs.serving import MetricsSnapshot
from spendlake.operators.metrics import entity_lookup, entity_metrics, summary
from tests.support import make_events_df, collect_records, values


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        {"impressions": 90, "clicks": 9, "cost": 18},
        {"impressions": 10.5, "clicks": 6, "cost": 4.004},
        {"source": "", "impressions": 0, "clicks": 0, "cost": 7},
        {"entity_id": None, "source": None, "cost": 7},
        {"entity_id": "autumn", "source": "video", "cost": 7},
    )


def test_rates_are_ratios_of_sums_and_ties_are_broken_by_name(events):
    assert [tuple(row.values()) for row in collect_records(entity_metrics(events))] == [
        ("spring", "search", 100, 15, 22.0, 15 / 100.5, (18 + 4.004) / 15),
        ("autumn", "video", 100, 10, 7.0, 0.1, 0.7),
        ("spring", "", 0, 0, 7.0, 0.0, 0.0),
        (None, None, 100, 10, 7.0, 0.1, 0.7),
    ]


def test_lookup_applies_both_filters_and_treats_empty_string_as_value(events):
    assert values(entity_lookup(events, source=""), "entity_id", "source") == [
        ("spring", "")
    ]
    assert values(entity_lookup(events, entity_id="spring", limit=1), "source") == [
        ("search",)
    ]
    assert entity_lookup(events, source="video", entity_id="spring").isEmpty()
    assert entity_lookup(events, source="Search").isEmpty()


@pytest.mark.parametrize("limit", [0, -1, 1001])
def test_lookup_rejects_out_of_range_limit(events, limit):
    with pytest.raises(ValueError, match="between 1 and 1000"):
        entity_lookup(events, limit=limit)


def test_lookup_limit_defaults_to_100(spark):
    assert (
        entity_lookup(
            make_events_df(spark, *({"entity_id": str(i)} for i in range(101)))
        ).count()
        == 100
    )


def test_summary_rates_use_rounded_totals(events):
    assert tuple(summary(events).first()) == (
        2,
        3,
        300,
        35,
        43.0,
        35 / 300,
        43 / 35,
        "search",
    )


@pytest.mark.parametrize(
    ("costs", "top"),
    [
        ({"b": 5, "a": 5, None: 5}, "a"),
        ({"a": 5, None: 6}, None),
        ({"a": 5.001, "b": 5.002}, "b"),
    ],
)
def test_top_source(spark, costs, top):
    events_df = make_events_df(
        spark, *({"source": source, "cost": cost} for source, cost in costs.items())
    )
    assert summary(events_df).first().top_source_by_cost == top


def test_snapshot_results_match_table_queries(events):
    snapshot = MetricsSnapshot(events)
    for lookup_kwargs in (
        {},
        {"source": ""},
        {"entity_id": "spring", "limit": 1},
        {"source": "unknown"},
    ):
        assert snapshot.lookup(**lookup_kwargs) == collect_records(
            entity_lookup(events, **lookup_kwargs)
        )
    assert [snapshot.summary()] == collect_records(summary(events))
    with pytest.raises(ValueError, match="between 1 and 1000"):
        snapshot.lookup(limit=0)


def test_empty_input_returns_zero_totals_and_no_entities(spark):
    assert tuple(summary(make_events_df(spark)).first()) == (
        0,
        0,
        0,
        0,
        0.0,
        0.0,
        0.0,
        None,
    )
    assert entity_metrics(make_events_df(spark)).isEmpty()


def write_external_file(path) -> None:
    """Write a Parquet file as an external tool would, with integer counts and only the columns the reports need."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                "entity_id": ["a"],
                "source": ["s"],
                "impressions": [8],
                "clicks": [2],
                "cost": [1.0],
            }
        ),
        path,
    )
