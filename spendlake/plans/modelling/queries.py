"""Model training and scoring on the stored events. Predictions are made on held-out events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlake.models import event_rates
from spendlake.models.channel_imputation import ChannelClassifier
from spendlake.models.ctr_factors import fit_ctr_factors
from spendlake.models.forecast import backtest_spend
from spendlake.models.peers import find_nearest_peers
from spendlake.models.placement_fits import fit_response_curves, compute_smoothed_ctr
from spendlake.models.recommendations import recommend_channels
from spendlake.models.segments import segment_campaigns
from spendlake.models.traffic import score_traffic
from spendlake.sources.dataset import raw_events, stored_events
from spendlake.workspace import new_work_folder

FIRST_SCORED_DATE = date(2026, 3, 30)
FIRST_FORECAST_DATE = date(2026, 4, 6)


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = stored_events(spark, data_dir)
    is_training = event_rates.is_before_date(FIRST_SCORED_DATE)
    return events.where(is_training), events.where(~is_training)


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each campaign's five nearest neighbours by spend distribution, as a peer group for benchmarking rates."""
    return find_nearest_peers(stored_events(spark, data_dir))


def adjusted_ctr_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the effects of campaign, channel and country on CTR."""
    return fit_ctr_factors(stored_events(spark, data_dir))


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into five segments by channel mix."""
    return segment_campaigns(stored_events(spark, data_dir))


def smoothed_entity_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTRs that remain comparable at low impression counts."""
    return compute_smoothed_ctr(stored_events(spark, data_dir))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of daily clicks against daily spend for each campaign and channel."""
    return fit_response_curves(stored_events(spark, data_dir))


def ctr_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a CTR model on earlier events, then score the later events with the saved model."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_path = new_work_folder(spark, "ctr-model")
    event_rates.train_ctr_model(train_df, model_path)
    return event_rates.predict_ctr(test_df, model_path).select(
        "event_id", "impressions", "clicks", "predicted_ctr"
    )


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a conversion model on earlier events and predict conversion probabilities for later events."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model_path = new_work_folder(spark, "conversion-model")
    event_rates.train_conversion_model(train_df, model_path)
    return event_rates.predict_conversions(test_df, model_path)


def missing_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute spend for raw rows with a missing or invalid cost, and score valid rows for evaluation."""
    model_path = new_work_folder(spark, "cost-model")
    event_rates.train_cost_model(stored_events(spark, data_dir), model_path)
    return event_rates.estimate_costs(raw_events(spark, data_dir), model_path)


def missing_source_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing channels, and predict the channel of all holdout-period events for evaluation."""
    events = stored_events(spark, data_dir)
    is_training = (
        event_rates.is_before_date(FIRST_SCORED_DATE) & col("source").isNotNull()
    )
    classifier = ChannelClassifier.train(events.where(is_training))
    return classifier.predict(events.where(~is_training)).select(
        "event_id", "source", "predicted_source"
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one week of daily spend forecasts against actual spend for each active campaign."""
    return backtest_spend(stored_events(spark, data_dir), FIRST_FORECAST_DATE)


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three unused channels per campaign that perform well for similar campaigns."""
    return recommend_channels(stored_events(spark, data_dir))


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events with clicks for likely bot traffic, using a CTR model trained on all stored events."""
    events = stored_events(spark, data_dir)
    model_path = new_work_folder(spark, "ctr-model")
    event_rates.train_ctr_model(events, model_path)
    return score_traffic(events, model_path)
