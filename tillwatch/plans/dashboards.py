"""Aggregates for the fraud team's dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from tillwatch import schemas
from tillwatch.functions.clock import utc_week_start
from tillwatch.functions.numbers import (
    amount_total,
    sum_money,
    percent,
    approx_quantiles,
)
from tillwatch.functions.risk import is_alert
from tillwatch.plans.alerts import filter_alerted_transactions
from tillwatch.plans.merchants import with_category

CATEGORY_KEY = ("event_date", "category_mcc")
DAILY_CATEGORY_SCHEMA = schemas.schema(
    event_date=schemas.DATE,
    category_mcc=schemas.INT,
    transactions=schemas.LONG,
    amount_total=schemas.MONEY_TOTAL,
    fraud_transactions=schemas.LONG,
    fraud_amount=schemas.MONEY_TOTAL,
)


def aggregate_daily_by_channel(transactions: DataFrame) -> DataFrame:
    """Aggregate daily volume, customers and fraud per channel. The all-channel total has a null channel."""
    grouped = transactions.groupingSets(
        [["event_date", "channel"], ["event_date"]], "event_date", "channel"
    )
    txn_count, *other_aggregates = _volume_aggregates()
    totals = grouped.agg(
        txn_count, count_distinct("customer_id").alias("customers"), *other_aggregates
    )
    fraud_share = try_divide(
        col("fraud_amount").cast("double"), col("amount_total").cast("double")
    )
    return totals.withColumn("fraud_amount_share", fraud_share)


def aggregate_daily_by_category(
    transactions: DataFrame, master: DataFrame
) -> DataFrame:
    """Aggregate daily volume and fraud per category, pre-aggregating by merchant before joining the master table."""
    per_merchant = transactions.groupBy("event_date", "merchant_id").agg(
        *_volume_aggregates()
    )
    per_category = with_category(per_merchant, master).groupBy(*CATEGORY_KEY)
    return per_category.agg(
        F.sum("transactions").alias("transactions"),
        sum_money("amount_total").alias("amount_total"),
        F.sum("fraud_transactions").alias("fraud_transactions"),
        sum_money("fraud_amount").alias("fraud_amount"),
    )


def aggregate_weekly_by_tier(scored: DataFrame) -> DataFrame:
    """Aggregate weekly alert volume, confirmed fraud and precision per risk tier."""
    alert_count = count("*")
    confirmed_count = count_if("is_fraud")
    return (
        filter_alerted_transactions(scored)
        .groupBy(utc_week_start("event_time").alias("week_start"), "risk_level")
        .agg(
            alert_count.alias("alerts"),
            count_distinct("customer_id").alias("customers"),
            confirmed_count.alias("confirmed"),
            amount_total().alias("alerted_amount"),
            percent(confirmed_count, alert_count).alias("precision_pct"),
        )
    )


def aggregate_fraud_losses(scored: DataFrame, master: DataFrame) -> DataFrame:
    """Sum detected, missed and unscored fraud amounts and false positive amounts per category and channel."""
    is_fraud = col("is_fraud")
    score = col("probability")
    outcomes = {
        "caught_amount": is_fraud & is_alert(score),
        "missed_amount": is_fraud & score.isNotNull() & ~is_alert(score),
        "unscored_amount": is_fraud & score.isNull(),
        "false_alert_amount": ~is_fraud & is_alert(score),
    }
    per_merchant = scored.groupBy("merchant_id", "channel").agg(
        *[amount_total(condition).alias(name) for name, condition in outcomes.items()]
    )
    per_category = with_category(per_merchant, master).groupBy(
        "category_mcc", "channel"
    )
    return per_category.agg(*[sum_money(name).alias(name) for name in outcomes])


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per category, channel and label, using mergeable sketches of bounded size."""
    return transactions.groupBy("mcc", "channel", "is_fraud").agg(
        count("*").alias("transactions"),
        *approx_quantiles("amount", p05=0.05, p50=0.5, p95=0.95, p99=0.99),
        F.max("amount").alias("max_amount"),
    )


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("transactions"),
        amount_total().alias("amount_total"),
        count_if("is_fraud").alias("fraud_transactions"),
        amount_total(col("is_fraud")).alias("fraud_amount"),
    ]
