"""Validate models against brute-force results, their defining equations, or holdout events."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import concat_ws, lower, trim

from spendlake.models import event_rates
from spendlake.models.channel_imputation import ChannelClassifier
from spendlake.models.ctr_factors import fit_ctr_factors
from spendlake.models.forecast import forecast_spend
from spendlake.models.peers import find_nearest_peers
from spendlake.models.recommendations import recommend_channels
from spendlake.models.segments import segment_campaigns
from spendlake.models.traffic import score_traffic
from spendlake.plans.modelling import queries as modelling
from spendlake.plans.statements import prepend_shared_ctes
from spendlake.sources.dataset import stored_events
from spendlake.sources.location import HadoopPath
from spendlake.workspace import get_shared_folder
from tests.support import make_events_df, run_sql, values

SPLIT_TIMESTAMP = pd.Timestamp(modelling.FIRST_SCORED_DATE, tz="UTC")
NULL_PLACEHOLDER = "(null)"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def history(spark, training_dir) -> pd.DataFrame:
    return to_pandas(stored_events(spark, training_dir))


def build_spend_matrix(events: pd.DataFrame, *columns: str) -> pd.DataFrame:
    spend_events = events[events.entity_id.notna() & (events.cost > 0)].fillna(
        {column: NULL_PLACEHOLDER for column in columns}
    )
    return spend_events.pivot_table(
        "cost", "entity_id", list(columns), "sum", fill_value=0
    )


def assert_peers_near_optimal(
    events: pd.DataFrame, peers: pd.DataFrame, tolerance: float = 0.01
) -> None:
    spend = build_spend_matrix(events, "source", "country")
    unit_vectors = spend.to_numpy() / np.linalg.norm(spend, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    entity_idx = spend.index.get_indexer(peers.entity_id)
    peer_idx = spend.index.get_indexer(peers.peer_entity_id)
    assert (
        len(peers)
        == len(peers.drop_duplicates(["entity_id", "peer_entity_id"]))
        == len(spend) * min(5, len(spend) - 1)
    )
    np.testing.assert_allclose(
        peers.similarity, similarities[entity_idx, peer_idx], atol=1e-9
    )
    assert (
        peers.similarity
        >= -np.sort(-similarities)[entity_idx, peers.peer_rank - 1] - tolerance - 1e-9
    ).all()


def test_peers_are_near_optimal_on_stored_events(spark, training_dir, history):
    assert_peers_near_optimal(
        history, to_pandas(modelling.similar_entities(spark, training_dir))
    )


def test_peers_are_exact_across_shards_with_duplicate_profiles(spark, as_on_a_cluster):
    rng = random.Random(1)
    random_rows = [
        {
            "entity_id": f"c{i}",
            "source": rng.choice(["a", "b", None]),
            "country": rng.choice(["a", None]),
            "cost": rng.random(),
        }
        for i in range(120)
        for _ in range(3)
    ]
    same_profile_rows = [
        {"entity_id": f"same{i}", "source": "a", "country": "a", "cost": i + 1}
        for i in range(60)
    ]
    edge_case_rows = [
        {"entity_id": None},
        {"entity_id": "free", "cost": 0},
        {"entity_id": "alone", "source": "radio"},
    ]
    events_df = make_events_df(spark, *random_rows, *same_profile_rows, *edge_case_rows)
    assert_peers_near_optimal(
        to_pandas(events_df),
        to_pandas(find_nearest_peers(events_df, tolerance=0, shard_size=8)),
        0,
    )


@pytest.mark.parametrize("campaigns", [0, 1, 3])
def test_all_campaign_pairs_are_peers_for_small_inputs(spark, campaigns):
    events_df = make_events_df(
        spark, *({"entity_id": f"c{n}", "source": f"s{n}"} for n in range(campaigns))
    )
    assert values(find_nearest_peers(events_df), "similarity") == [(0.0,)] * (
        campaigns * max(campaigns - 1, 0)
    )


def assert_factors_reproduce_all_clicks(
    events: pd.DataFrame, factors: pd.DataFrame
) -> None:
    dimensions = ("entity_id", "source", "country")
    impression_events = events[events.impressions > 0].fillna(
        dict.fromkeys(dimensions, NULL_PLACEHOLDER)
    )
    factors_by_dim = {
        dim: group.fillna({"dimension_value": NULL_PLACEHOLDER}).set_index(
            "dimension_value"
        )
        for dim, group in factors.groupby("dimension")
    }
    impression_events["fitted"] = impression_events.impressions * np.prod(
        [impression_events[dim].map(factors_by_dim[dim].factor) for dim in dimensions],
        axis=0,
    )
    for dim in dimensions:
        totals = impression_events.groupby(dim)[
            ["impressions", "clicks", "fitted"]
        ].sum()
        np.testing.assert_allclose(
            factors_by_dim[dim].sort_index()[["impressions", "clicks"]],
            totals[["impressions", "clicks"]],
        )
        assert (
            (totals.fitted - totals.clicks).abs()
            <= np.maximum(0.05, 0.001 * totals.clicks)
        ).all()
        assert (factors_by_dim[dim].factor[factors_by_dim[dim].clicks == 0] == 0).all()
    if impression_events.clicks.any():
        for dim in ("entity_id", "country"):
            assert np.average(
                factors_by_dim[dim].factor, weights=factors_by_dim[dim].impressions
            ) == pytest.approx(1)


def test_ctr_factors_reproduce_clicks_on_stored_events(spark, training_dir, history):
    assert_factors_reproduce_all_clicks(
        history, to_pandas(modelling.adjusted_ctr_factors(spark, training_dir))
    )


def test_ctr_factors_handle_nulls_and_zero_click_values(spark):
    rng = random.Random(2)
    rows = [
        {
            "entity_id": campaign,
            "source": source,
            "country": country,
            "clicks": 0 if "mute" in (campaign, source) else rng.randint(1, 30),
        }
        for campaign in ("a", "b", None, "mute")
        for source in ("x", None, "mute")
        for country in ("NO", None)
    ]
    events_df = make_events_df(
        spark, *rows[1:], {"entity_id": "unshown", "impressions": 0, "clicks": 0}
    )
    assert_factors_reproduce_all_clicks(
        to_pandas(events_df), to_pandas(fit_ctr_factors(events_df))
    )


def test_ctr_factors_clean_up_temp_files_for_high_cardinality_input(spark):
    events_df = spark.range(52_900).selectExpr(
        "string(pmod(hash(id), 40)) AS entity_id",
        "string(id % 230) AS source",
        "string(id DIV 230) AS country",
        "1000D AS impressions",
        "double(1 + id % 230 % 7 + pmod(hash(id), 40)) AS clicks",
    )
    assert_factors_reproduce_all_clicks(
        to_pandas(events_df), to_pandas(fit_ctr_factors(events_df))
    )
    assert not [
        name
        for name in HadoopPath.of(spark, get_shared_folder(spark)).entries()
        if name.startswith("ctr-factors")
    ]


def test_ctr_factors_handle_zero_clicks_and_empty_input(spark):
    assert (
        values(fit_ctr_factors(make_events_df(spark, {"clicks": 0})), "factor")
        == [(0.0,)] * 3
    )
    assert fit_ctr_factors(make_events_df(spark)).isEmpty()


def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, training_dir, history
):
    spend = build_spend_matrix(history, "source")
    segments = (
        to_pandas(modelling.entity_segments(spark, training_dir))
        .set_index("entity_id")
        .sort_index()
    )
    profiles = spend.div(spend.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(segments.cost, spend.sum(axis=1))
    np.testing.assert_allclose(
        segments.distance,
        distances[np.arange(len(segments)), segments.segment],
        atol=1e-6,
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (segments.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_rare_profiles_get_separate_segments(spark):
    common_rows = [{"entity_id": f"c{i}", "cost": i + 1} for i in range(200)]
    rare_rows = [
        {"entity_id": f"only {source}", "source": source}
        for source in ("a", "b", "c", None)
    ]
    segments_df = segment_campaigns(
        make_events_df(
            spark,
            *common_rows,
            *rare_rows,
            {"entity_id": None},
            {"entity_id": "free", "cost": 0},
        )
    )
    assert values(
        segments_df.groupBy("segment", "distance").count(), "count", "distance"
    ) == [(1, 0.0)] * 4 + [(200, 0.0)]
    assert segment_campaigns(make_events_df(spark)).isEmpty()


def test_profiles_differing_only_in_rare_channels_get_separate_segments(spark):
    broad_rows = [
        {"entity_id": f"broad {campaign_idx}", "source": f"s{source_idx}"}
        for campaign_idx in range(4)
        for source_idx in range(300)
    ]
    niche_rows = [
        {"entity_id": f"niche {i}", "source": source, "cost": cost}
        for i in range(4)
        for source, cost in (("s0", 999), (f"rare {i}", 1))
    ]
    segments_df = segment_campaigns(make_events_df(spark, *broad_rows, *niche_rows))
    assert values(segments_df.groupBy("segment").count(), "count") == [(1,)] * 4 + [
        (4,)
    ]


def test_ctr_model_beats_global_ctr_baseline_on_holdout(spark, training_dir, history):
    scored = to_pandas(modelling.ctr_prediction(spark, training_dir))
    training_events = history[history.event_timestamp < SPLIT_TIMESTAMP]
    baseline_ctr = training_events.clicks.sum() / training_events.impressions.sum()
    assert (
        len(scored)
        == (
            (history.event_timestamp >= SPLIT_TIMESTAMP) & (history.impressions > 0)
        ).sum()
    )
    assert scored.predicted_ctr.between(0, 1).all()
    errors = [
        (scored.clicks - scored.impressions * rate).abs().sum()
        for rate in (scored.predicted_ctr, baseline_ctr)
    ]
    assert errors[0] <= 0.7 * errors[1]


def test_conversion_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, training_dir, history
):
    scored = to_pandas(modelling.conversion_propensity(spark, training_dir))
    labelled = scored.dropna(subset="is_conversion").astype({"is_conversion": bool})
    positives = labelled.is_conversion.sum()
    negatives = (~labelled.is_conversion).sum()
    auc = (
        labelled.probability.rank()[labelled.is_conversion].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert (
        len(scored) == (history.event_timestamp >= SPLIT_TIMESTAMP).sum()
        and scored.probability.between(0, 1).all()
    )
    assert auc >= 0.65
    assert abs(labelled.probability.mean() - labelled.is_conversion.mean()) <= 0.03


def test_cost_model_beats_global_cpc_baseline_on_raw_rows(spark, training_dir, history):
    sql = """SELECT arrival_id, clicks, if(is_valid, cost, NULL) AS reported_cost
                FROM checked WHERE rejection_reason IN ('', 'invalid cost')"""
    ground_truth = run_sql(
        training_dir, prepend_shared_ctes(["raw_input", "checking"], sql)
    ).to_pandas()
    estimates = to_pandas(modelling.missing_cost_estimates(spark, training_dir))
    joined = estimates.merge(ground_truth)
    baseline_cost = joined.clicks * history.cost.sum() / history.clicks.sum()
    assert (
        len(joined) == len(estimates) == len(ground_truth)
        and (joined.estimated_cost >= 0).all()
    )
    assert (joined.reported_cost - joined.estimated_cost).abs().sum() <= 0.8 * (
        joined.reported_cost - baseline_cost
    ).abs().sum()


def test_unseen_and_null_values_fall_back_to_base_rate(spark, tmp_path):
    model_path = str(tmp_path / "model")
    event_rates.train_ctr_model(
        make_events_df(spark, {"clicks": 30}, {"source": "video", "clicks": 10}),
        model_path,
    )
    unseen_df = make_events_df(
        spark,
        {"entity_id": None, "source": "new", "event_timestamp": "2030-01-01T03:00"},
    )
    assert values(event_rates.predict_ctr(unseen_df, model_path), "predicted_ctr") == [
        (pytest.approx(0.2),)
    ]
    event_rates.train_ctr_model(make_events_df(spark), model_path)
    assert values(event_rates.predict_ctr(unseen_df, model_path), "predicted_ctr") == [
        (0.0,)
    ]


def test_channel_classifier_beats_majority_class_baseline_on_holdout(
    spark, training_dir, history
):
    predictions = to_pandas(modelling.missing_source_imputation(spark, training_dir))
    is_training = (history.event_timestamp < SPLIT_TIMESTAMP) & history.source.notna()
    labelled = predictions.dropna(subset="source")
    assert sorted(predictions.event_id) == sorted(history.event_id[~is_training])
    assert predictions.predicted_source.isin(history.source[is_training]).all()
    assert (labelled.predicted_source == labelled.source).mean() >= (
        labelled.source == history.source[is_training].mode()[0]
    ).mean() + 0.2


def test_channel_classifier_handles_many_balanced_classes(spark):
    events_df = make_events_df(
        spark,
        *({"entity_id": f"c{n % 250}", "source": f"s{n % 250}"} for n in range(2_600)),
    )
    assert (
        ChannelClassifier.train(events_df)
        .predict(events_df)
        .where("NOT predicted_source <=> source")
        .isEmpty()
    )


def test_channel_classifier_handles_missing_features_and_empty_training_set(spark):
    featureless_df = make_events_df(
        spark,
        {
            "entity_id": None,
            "event_type": None,
            "country": None,
            "impressions": 0,
            "clicks": 0,
            "cost": 0,
        },
    )
    classifier = ChannelClassifier.train(
        make_events_df(spark, {"source": "video"}, {}, {}, {"source": None})
    )
    assert values(classifier.predict(featureless_df), "predicted_source") == [
        ("search",)
    ]
    assert values(
        ChannelClassifier.train(make_events_df(spark)).predict(featureless_df),
        "predicted_source",
    ) == [(None,)]


def test_forecast_beats_seasonal_naive_baseline(spark, training_dir, history):
    forecast = to_pandas(modelling.spend_forecast(spark, training_dir))
    daily_spend = history.groupby(
        ["entity_id", history.event_timestamp.dt.tz_convert("UTC").dt.date]
    ).cost.sum()
    start = modelling.FIRST_FORECAST_DATE
    active_campaigns = {
        campaign
        for campaign, day in daily_spend.index
        if start - timedelta(28) <= day < start
    }

    def get_lagged_spend(lag_days: int) -> np.ndarray:
        return daily_spend.reindex(
            zip(forecast.entity_id, forecast.forecast_date - timedelta(lag_days)),
            fill_value=0,
        ).to_numpy()

    assert (
        set(forecast.entity_id) == active_campaigns
        and len(forecast) == 7 * len(active_campaigns)
        and (forecast.forecast_cost >= 0).all()
    )
    np.testing.assert_allclose(forecast.actual_cost, get_lagged_spend(0))
    assert (forecast.forecast_cost - get_lagged_spend(0)).abs().sum() <= 0.95 * np.abs(
        get_lagged_spend(7) - get_lagged_spend(0)
    ).sum()


def test_forecast_ignores_spikes_and_future_events_and_detects_pauses(spark):
    start = date(2026, 4, 6)

    def make_daily_rows(campaign, days_ago, cost=20):
        return [
            {
                "entity_id": campaign,
                "event_timestamp": start - timedelta(offset),
                "cost": cost,
            }
            for offset in days_ago
        ]

    steady_rows = make_daily_rows("steady", range(1, 29)) + make_daily_rows(
        "steady", [3, 0, -1], cost=5_000
    )
    events_df = make_events_df(
        spark,
        *steady_rows,
        *make_daily_rows("paused", range(4, 29)),
        *make_daily_rows("ended", [29]),
        *make_daily_rows(None, [1]),
    )
    assert (
        values(forecast_spend(events_df, start), "entity_id", "forecast_cost")
        == [("paused", 0.0)] * 7 + [("steady", 20.0)] * 7
    )


def test_recommendations_recover_held_out_channels(spark, training_dir, history):
    spend = build_spend_matrix(
        history.assign(source=history.source.str.strip().str.lower()).dropna(
            subset="source"
        ),
        "source",
    )
    second_ranked_channels = {
        campaign: row.nlargest(2).index[1]
        for campaign, row in spend[(spend > 0).sum(axis=1) >= 2].iterrows()
    }
    held_out = dict(list(second_ranked_channels.items())[::3])
    campaign_channel_key = concat_ws("|", "entity_id", lower(trim("source")))
    training_df = stored_events(spark, training_dir).where(
        ~campaign_channel_key.isin(
            [f"{campaign}|{source}" for campaign, source in held_out.items()]
        )
    )
    top_recommendations = dict(
        values(recommend_channels(training_df, count=1), "entity_id", "source")
    )
    hit_rate = np.mean(
        [
            top_recommendations.get(campaign) == source
            for campaign, source in held_out.items()
        ]
    )
    random_hit_rate = np.mean(
        [1 / ((spend.loc[campaign] == 0).sum() + 1) for campaign in held_out]
    )
    assert hit_rate >= random_hit_rate + 0.1


def test_recommendations_exclude_used_channels_ignoring_case_and_whitespace(spark):
    peer_rows = [
        {"entity_id": f"peer{i}", "source": source, "cost": cost}
        for i in range(3)
        for source, cost in (("search", 90), ("video", 5), ("email", 4))
    ]
    new_campaign_rows = [
        {"entity_id": "new", "cost": 50},
        {"entity_id": "new", "source": " Video", "cost": 1},
        {"entity_id": "new", "source": None},
    ]
    recommendations_df = recommend_channels(
        make_events_df(spark, *peer_rows, *new_campaign_rows, {"entity_id": None})
    )
    assert values(recommendations_df, "entity_id", "source", "peers", "peer_cpc") == [
        ("new", "email", 3, 0.4)
    ]
    assert values(recommendations_df, "budget_share") == [
        (pytest.approx(3 / 4 * 4 / 99),)
    ]


def test_traffic_scores_flag_click_floods_in_stored_events(spark, training_dir):
    scored = to_pandas(modelling.invalid_traffic_scores(spark, training_dir))
    is_flood = (scored.clicks >= 20) & (scored.clicks > scored.impressions / 2)
    assert scored.score.between(0, 1).all() and scored.event_id.is_unique
    assert scored.is_suspicious[is_flood].mean() >= 0.9
    assert scored.is_suspicious[~is_flood].mean() <= 0.01


def test_duplicate_event_gets_higher_traffic_score(spark, tmp_path):
    normal_rows = [{"cost": i, "clicks": 4 + i % 3} for i in range(200)]
    anomalous_rows = [
        {"event_id": "flood", "clicks": 80},
        {"event_id": "first", "cost": 0.5},
        {"event_id": "repeat", "cost": 0.5},
    ]
    events_df = make_events_df(
        spark, *normal_rows, *anomalous_rows, {"event_id": "unclicked", "clicks": 0}
    )
    event_rates.train_ctr_model(events_df, str(tmp_path / "model"))
    scored = to_pandas(score_traffic(events_df, str(tmp_path / "model"))).set_index(
        "event_id"
    )
    assert (
        list(scored.index[scored.is_suspicious]) == ["flood"]
        and "unclicked" not in scored.index
    )
    assert scored.score["repeat"] > scored.score["first"]
