"""Monitoring queries for the deployed scoring service and its input features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.clock import utc_day_start
from tillwatch.plans import features, monitoring
from tillwatch.queries.common import (
    load_feature_sources,
    load_scored_transactions,
    load_transactions,
)
from tillwatch.sources.inputs import InputTables

# Start date of the recent period for drift detection. All earlier data is the baseline.
RECENT_START = date(2026, 2, 16)


def score_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC-PR and AUC-ROC of each deployed model version."""
    return monitoring.auc_by_version(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, recall, precision and detected fraud amount at each candidate alert threshold."""
    return monitoring.threshold_sweep(load_scored_transactions(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with the observed fraud rate. Training on rebalanced data inflates the scores."""
    return monitoring.compute_calibration(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps each model version's inflated scores to calibrated fraud probabilities."""
    return monitoring.recalibrate_scores(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )


def daily_card_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each day's defrauded cards are found by reviewing the 100 highest-risk cards."""
    return monitoring.card_precision(load_scored_transactions(spark, data_dir))


def fraud_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defrauded card's time to first alert and the loss that blocking it then would have prevented."""
    return monitoring.detection_delay(load_scored_transactions(spark, data_dir))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk tier transitions for transactions scored by both ``v1`` and ``v2``."""
    return monitoring.compute_tier_transitions(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
        "v1",
        "v2",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the baseline and recent periods, as a retraining signal."""
    is_recent = col("event_time") >= utc_day_start(RECENT_START)
    return monitoring.feature_drift(
        features.with_hindsight(load_feature_sources(spark, data_dir)), is_recent
    )


def scoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with no scoring response or only failed ones, and responses that match no transaction."""
    return monitoring.find_scoring_gaps(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )


def scoring_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail latency from a transaction's arrival to its first valid score."""
    return monitoring.compute_latency_quantiles(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )
