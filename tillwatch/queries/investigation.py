"""Queries for fraud analysts: case review, known fraud patterns and fraud rings."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import alerts, customers, features, merchants, networks, patterns
from tillwatch.queries.common import (
    load_feature_sources,
    load_scored_transactions,
    load_transactions,
)
from tillwatch.sources.inputs import InputTables


def alert_case_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its merchant, the customer's prior 24-hour activity and its rank in the daily queue."""
    return alerts.build_case_sheet(
        load_scored_transactions(spark, data_dir),
        InputTables(spark, data_dir).merchants.read(),
    )


def risk_weighted_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample weighted towards fraud and customers with repeated alerts."""
    return alerts.sample_for_review(
        load_transactions(spark, data_dir),
        alerts.filter_alerted_transactions(load_scored_transactions(spark, data_dir)),
    )


def small_amount_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: bursts of very small payments made minutes apart by one customer."""
    return patterns.small_amount_bursts(load_transactions(spark, data_dir))


def high_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases of at least eight times the customer's prior average amount."""
    return patterns.high_amount_outliers(load_transactions(spark, data_dir))


def cloned_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of transactions on the same card that imply an impossible travel speed."""
    return patterns.cloned_card_trips(load_transactions(spark, data_dir))


def first_seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each customer first used each device, to validate the producers' new-device flag."""
    return customers.first_seen_devices(load_transactions(spark, data_dir))


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of simple rules on the gold features, as a baseline for models."""
    return patterns.rule_performance(
        features.with_customer_features(load_feature_sources(spark, data_dir))
    )


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely points of compromise: merchants where cards were used shortly before their first fraud."""
    return patterns.common_points_of_purchase(load_transactions(spark, data_dir))


def merchant_card_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per merchant over seven-day windows, to measure exposure in a breach."""
    return merchants.card_exposure(load_transactions(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared cards and devices, with fraud metrics per group."""
    return networks.find_linked_groups(load_transactions(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-card or shared-device hops from each customer to the nearest customer with fraud."""
    return networks.distance_to_fraud(load_transactions(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from defrauded customers through their merchants to rank customers with no fraud yet."""
    return networks.propagate_risk(load_transactions(spark, data_dir))
