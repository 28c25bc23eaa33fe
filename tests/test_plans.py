"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re
from datetime import date

import pytest

from tests.support.plans import get_final_plan
from tests.support.rows import arrivals
from tillwatch.plans import silver
from tillwatch.queries import get_query_registry
from tillwatch.queries.common import load_scored_transactions


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_final_plan(
        get_query_registry()["hourly_fraud_distribution"](spark, small_data)
    )
    scanned_cols = set(
        re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan).group(1))
    )
    assert scanned_cols == {
        "record_id",
        "txn_id",
        "event_time",
        "amount",
        "is_fraud",
        "arrived_at",
    }
    assert "GreaterThanOrEqual(amount,0.00)" in plan


def test_score_join_reuses_deduplication_shuffles(spark, small_data):
    assert (
        get_final_plan(load_scored_transactions(spark, small_data)).count("Exchange")
        == 2
    )


def test_all_features_share_one_customer_sort_and_one_merchant_sort(spark, small_data):
    plan = get_final_plan(
        get_query_registry()["point_in_time_features"](spark, small_data)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "merchant_id",
        "customer_id",
    ]
    assert (plan.count("Sort [customer_id"), plan.count("Sort [merchant_id")) == (1, 1)


def test_top_fraud_merchants_avoids_global_sort(spark, small_data):
    assert "TakeOrderedAndProject" in get_final_plan(
        get_query_registry()["top_fraud_merchants"](spark, small_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_quality_report",
        "common_point_of_purchase",
        "fraud_loss_by_category",
        "fraud_rate_by_category",
        "rejected_history_lines",
        "risk_weighted_review_sample",
        "scoring_gaps",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_join_or_python_udf(
    spark, small_data, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_final_plan(get_query_registry()[name](spark, small_data)),
    )
