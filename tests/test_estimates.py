"""Tests that sketches, filters and samples stay within their stated error bounds."""

from pathlib import Path

import numpy as np
from pyspark.sql.functions import col, concat, lit, when

from spendlake.operators import sketches
from spendlake.operators.id_filter import build_id_filter, flag_candidate_ids
from spendlake.operators.rejections import sample_rejected_rows
from spendlake.plans.estimates import queries as estimates
from spendlake.plans.statements import prepend_shared_ctes
from spendlake.sources.dataset import raw_events
from spendlake.sources.result_tables import save_table
from tests.support import make_events_df, make_raw_df, run_sql, values


def run_exact_query(data_dir, query, **tables):
    return run_sql(
        data_dir,
        prepend_shared_ctes(["raw_input", "checking", "history"], query),
        **tables,
    ).to_pandas()


def test_active_campaign_estimates_are_within_five_percent(spark, data_dir):
    approx_pdf = estimates.approx_active_entities(spark, data_dir).toArrow().to_pandas()
    exact_pdf = run_exact_query(
        data_dir,
        """SELECT source, grain, period_start, count(*) AS events, count(DISTINCT entity_id) AS entities
           FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                    unnest([event_date, date_trunc('week', event_date)::DATE, NULL]) AS period_start FROM history)
           WHERE entity_id IS NOT NULL GROUP BY ALL""",
    )
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=["source", "grain", "period_start", "events"]
    )
    normalized_error = (
        joined_pdf.estimated_entities - joined_pdf.entities
    ).abs() / np.maximum(2, 0.05 * joined_pdf.entities)
    assert len(joined_pdf) == len(approx_pdf) == len(exact_pdf)
    assert (normalized_error <= 1).mean() >= 0.99 and normalized_error.max() <= 2


def test_campaign_is_counted_once_per_period_even_with_empty_name(spark):
    days = ("2026-03-02", "2026-03-03", "2026-03-09")
    events_df = make_events_df(
        spark,
        *(
            {"entity_id": name, "event_timestamp": day}
            for name in ("", "a", None)
            for day in days
        ),
    )
    periods_df = sketches.estimate_active_campaigns(
        sketches.build_daily_campaign_sketches(events_df)
    )
    assert values(
        periods_df.where("grain <> 'day'"), "grain", "events", "estimated_entities"
    ) == [
        ("all", 6, 2),
        ("week", 2, 2),
        ("week", 4, 2),
    ]


def test_distinct_id_estimates_are_within_two_percent(spark, data_dir):
    approx_table = estimates.approx_duplicate_rate(spark, data_dir).toArrow()
    joined_pdf = run_exact_query(
        data_dir,
        """SELECT found.*, count(*) FILTER (checked.batch_no = found.batch_no) AS true_rows,
               count(DISTINCT event_id) FILTER (checked.batch_no = found.batch_no) AS ids,
               count(DISTINCT event_id) AS ids_to_date
           FROM found JOIN checked ON checked.batch_no <= found.batch_no AND event_id IS NOT NULL GROUP BY ALL""",
        found=approx_table,
    )
    assert len(joined_pdf) == len(
        run_exact_query(
            data_dir, "SELECT DISTINCT batch_no FROM checked WHERE event_id IS NOT NULL"
        )
    )
    assert (joined_pdf.id_rows == joined_pdf.true_rows).all()
    for estimate, exact in (
        (joined_pdf.estimated_ids, joined_pdf.ids),
        (joined_pdf.estimated_ids_to_date, joined_pdf.ids_to_date),
    ):
        assert ((estimate - exact).abs() <= np.maximum(2, 0.02 * exact)).all()
    np.testing.assert_allclose(
        joined_pdf.duplicate_share,
        np.maximum(0, 1 - joined_pdf.estimated_ids / joined_pdf.id_rows),
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    approx_table = estimates.approx_metric_quantiles(spark, data_dir).toArrow()
    metrics_sql = """SELECT * FROM (SELECT source, cost, clicks / nullif(impressions, 0) AS ctr,
                     cost / nullif(clicks, 0) AS cpc FROM stored_events) UNPIVOT (x FOR metric IN (cost, ctr, cpc))"""
    ranks_pdf = run_exact_query(
        data_dir,
        f"""SELECT found.*, count(*) AS n,
                count(*) FILTER (x < estimate) + 1 AS low, count(*) FILTER (x <= estimate) AS high
            FROM found JOIN ({metrics_sql}) m ON m.source IS NOT DISTINCT FROM found.source AND m.metric = found.metric
            GROUP BY ALL""",
        found=approx_table,
    )
    target_rank = ranks_pdf.n * ranks_pdf.percentile / 100
    tolerance = 0.002 * ranks_pdf.n + 1
    assert (
        len(ranks_pdf)
        == approx_table.num_rows
        == 6
        * len(
            run_exact_query(
                data_dir, f"SELECT DISTINCT source, metric FROM ({metrics_sql})"
            )
        )
    )
    assert ((ranks_pdf.events == ranks_pdf.n) & (ranks_pdf.low <= ranks_pdf.high)).all()
    assert (
        (ranks_pdf.low <= target_rank + tolerance)
        & (ranks_pdf.high >= target_rank - tolerance)
    ).all()


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    approx_pdf = estimates.heavy_hitter_entities(spark, data_dir).toArrow().to_pandas()
    exact_pdf = run_exact_query(
        data_dir,
        """SELECT batch_no, entity_id, count(*) AS n, (sum(n) OVER (PARTITION BY batch_no))::BIGINT AS batch_rows
           FROM checked WHERE entity_id IS NOT NULL GROUP BY batch_no, entity_id""",
    )
    joined_pdf = approx_pdf.merge(exact_pdf, on=["batch_no", "entity_id", "batch_rows"])
    assert len(joined_pdf) == len(approx_pdf)
    assert (joined_pdf.n * 100 >= joined_pdf.batch_rows).sum() == (
        exact_pdf.n * 100 >= exact_pdf.batch_rows
    ).sum()
    assert (
        (joined_pdf.estimated_rows - joined_pdf.n).abs()
        <= 0.002 * joined_pdf.batch_rows
    ).all()


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    campaign = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 300 < 5, "one percent")
        .when(row_id % 300 < 8, "less")
    )
    raw_df = spark.range(300_000).select(
        lit(1).alias("batch_no"),
        campaign.otherwise(row_id.cast("string")).alias("entity_id"),
    )
    heavy_hitters = dict(
        values(sketches.find_heavy_hitters(raw_df), "entity_id", "estimated_rows")
    )
    assert heavy_hitters.keys() == {"third", "one percent"}
    assert (
        abs(heavy_hitters["third"] - 100_000) <= 600
        and abs(heavy_hitters["one percent"] - 3_000) <= 600
    )


def test_prefilter_has_no_false_negatives(spark, data_dir):
    approx_pdf = estimates.stored_id_prefilter(spark, data_dir).toArrow().to_pandas()
    exact_pdf = run_exact_query(
        data_dir,
        """SELECT event_id, count(*) AS raw_rows, event_id IN (SELECT event_id FROM stored_events) AS is_stored
           FROM checked WHERE event_id IS NOT NULL GROUP BY event_id""",
    )
    joined_pdf = approx_pdf.merge(exact_pdf, on=["event_id", "raw_rows"])
    assert len(joined_pdf) == len(approx_pdf) == len(exact_pdf)
    assert joined_pdf.maybe_stored[joined_pdf.is_stored].all()
    assert (
        joined_pdf.maybe_stored[~joined_pdf.is_stored].sum()
        <= 0.02 * (~joined_pdf.is_stored).sum() + 5
    )


def test_id_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_ids_df(start, end):
        return spark.range(start, end).select(
            concat(lit("ev-"), "id").alias("event_id")
        )

    id_filter = save_table(
        build_id_filter(make_ids_df(0, 200_000)), str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "filter").iterdir())
        < 3 * 200_000
    )
    assert (
        flag_candidate_ids(make_ids_df(0, 200_000), id_filter)
        .where("maybe_stored")
        .count()
        == 200_000
    )
    assert (
        flag_candidate_ids(make_ids_df(200_000, 400_000), id_filter)
        .where("maybe_stored")
        .count()
        < 0.003 * 200_000
    )


def test_id_filter_from_empty_table_flags_no_candidates(spark):
    flagged_df = flag_candidate_ids(
        make_events_df(spark, {}).select("event_id"),
        build_id_filter(make_events_df(spark)),
    )
    assert values(flagged_df, "maybe_stored") == [(False,)]


def test_review_sample_has_expected_size_and_is_uniform_and_deterministic(
    spark, data_dir
):
    sample_df = estimates.quarantine_review_sample(spark, data_dir)
    strata_sql = """SELECT arrival_id, batch_no, rejection_reason, count(*) OVER stratum AS stratum_rows,
                    rank() OVER (stratum ORDER BY arrival_id) AS place
                FROM checked WHERE NOT is_valid WINDOW stratum AS (PARTITION BY batch_no, rejection_reason)"""
    population_pdf = run_exact_query(data_dir, strata_sql)
    sample_pdf = sample_df.toArrow().to_pandas().merge(population_pdf)
    assert (
        sample_pdf.arrival_id.is_unique
        and len(sample_pdf) == sample_df.count() == (population_pdf.place <= 10).sum()
    )
    assert np.isclose(sample_pdf.weight.sum(), len(population_pdf))
    assert (
        abs(((sample_pdf.place - 0.5) / sample_pdf.stratum_rows).mean() - 0.5)
        <= 1.5 / len(sample_pdf) ** 0.5
    )
    assert values(
        sample_rejected_rows(raw_events(spark, data_dir).repartition(5)), "arrival_id"
    ) == values(sample_df, "arrival_id")


def test_review_sample_includes_all_rows_of_small_strata(spark):
    raw_df = make_raw_df(
        spark, *[{"cost": "free"}] * 25, *[{"event_id": None, "batch_no": 2}] * 3, {}
    )
    counts_df = (
        sample_rejected_rows(raw_df)
        .groupBy("rejection_reason", "stratum_rows", "weight")
        .count()
    )
    assert values(counts_df, *counts_df.columns) == [
        ("invalid cost", 25, 2.5, 10),
        ("missing event_id", 3, 1.0, 3),
    ]
