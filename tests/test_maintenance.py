"""Tests for jobs that modify a published table, which must touch only the affected date partitions."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from spendlake.jobs.maintenance import compact
from spendlake.jobs.rollup import DailyRollup
from spendlake.operators.integrity import check_integrity
from spendlake.operators.merge import enrich
from spendlake.operators.metrics import entity_lookup, summary
from tests.support import make_events_df, make_raw_df, values


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_rollup_apply_is_idempotent(spark, tmp_path):
    batch_df = make_raw_df(
        spark,
        {"event_id": "s1", "cost": 999},
        {"cost": 5},
        {"source": None, "event_timestamp": "2000-01-01"},
    )
    for _ in range(2):
        rollup = DailyRollup(make_events_df(spark, {}), str(tmp_path))
        rollup.start()
        rollup.apply(1, batch_df)
        rollup.apply(2, batch_df)
        assert values(
            rollup.read(), "event_date", "source", "events", "cost", "cpc"
        ) == [
            (date(2000, 1, 1), None, 1, 20, 2),
            (march_date(2), "search", 2, 25, 1.25),
        ]


def test_integrity_check_counts_violations_per_constraint(spark):
    # These rows deliberately violate the integrity constraints.
    events_df = enrich(
        make_events_df(
            spark,
            {},
            {"event_id": "s1"},
            {"event_id": None},
            {"clicks": 101},
            {"cost": -1},
        )
    )
    corrupted_df = events_df.withColumns(
        {"event_date": when(col("cost") > 0, col("event_date")), "cpc": lit(2.0)}
    )
    assert dict(values(check_integrity(corrupted_df), "promise", "breaking_rows")) == {
        "has_id": 1,
        "id_is_unique": 1,
        "metrics_in_range": 2,
        "in_own_date_folder": 1,
        "ctr_follows_from_metrics": 0,
        "cpc_follows_from_metrics": 2,
    }
