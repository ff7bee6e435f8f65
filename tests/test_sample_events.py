"""Test that sample events are valid, follow the expected distributions and do not depend on partitioning."""

import pytest

from spendlake.plans.ingest.queries import sample_run_summary
from spendlake.sources.dataset import stored_events
from spendlake.sources.sample_events import COUNTRIES, SOURCES, sample_events
from tests.support import collect_records, settings


def test_values_follow_expected_distributions(spark):
    events = sample_events(spark, 40_000).toArrow().to_pandas()
    assert events.event_id.is_unique and events.event_id.min() == "evt_000000"
    assert set(events.entity_id) == {f"entity_{i:03d}" for i in range(1, 51)}
    assert (set(events.source), set(events.country)) == (set(SOURCES), set(COUNTRIES))
    shares = events.event_type.value_counts(normalize=True).to_dict()
    assert shares == pytest.approx(
        {"view": 0.7, "click": 0.25, "conversion": 0.05}, abs=0.01
    )
    assert (events.impressions.min(), events.impressions.max()) == (0, 999)
    assert (
        events.clicks.between(0, events.impressions).all()
        and events.cost.between(0, 25 * events.clicks.clip(1)).all()
    )
    assert events.event_timestamp.str[:10].agg(["min", "max"]).tolist() == [
        "2025-01-01",
        "2025-01-30",
    ]


def test_events_depend_on_seed_but_not_parallelism(spark):
    baseline = collect_records(sample_events(spark, 200), "event_id")
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_records(sample_events(spark, 200), "event_id") == baseline
    assert collect_records(sample_events(spark, 200, seed=1), "event_id") != baseline


def test_sample_run_summary_matches_generated_events(spark, data_dir):
    generated = (
        sample_events(spark, stored_events(spark, data_dir).count())
        .toArrow()
        .to_pandas()
    )
    result = sample_run_summary(spark, data_dir).first()
    assert (result.records_written, result.records_invalid) == (
        stored_events(spark, data_dir).count(),
        0,
    )
    assert (result.total_entities, result.total_sources) == (50, 4)
    assert (result.total_impressions, result.total_clicks) == (
        generated.impressions.sum(),
        generated.clicks.sum(),
    )
    assert result.total_cost == pytest.approx(generated.cost.sum(), abs=0.005)
    means = (
        result.total_impressions / len(generated),
        result.overall_ctr,
        result.overall_cpc,
    )
    assert means == pytest.approx((499.5, 0.5, 12.5), rel=5 / len(generated) ** 0.5)
