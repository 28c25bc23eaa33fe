"""Transformations for scores, alerts and downstream reports.

A *scored* DataFrame has one row per transaction and a ``probability`` rounded to four decimal places,
null if the transaction is unscored. Scores may come from the score log or from a model trained here.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lit,
    pmod,
    sha2,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch import schemas
from tillwatch.functions.clock import to_micros
from tillwatch.functions.risk import (
    REPEAT_ALERTS,
    SCORE_SCALE_FACTOR,
    is_alert,
    is_valid_probability,
    risk_level,
    to_scaled_score,
    to_score,
)
from tillwatch.functions.sampling import deterministic_uniform
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.operators.timeline import Timeline, older, so_far, up_to_now
from tillwatch.plans.features import BY_CUSTOMER
from tillwatch.sources.scratch import materialize

INDICATOR_DAYS = 30
CASE_LOOKBACK = timedelta(hours=24)
ESCALATION_WINDOW = timedelta(days=7)

# Sampling fraction for each stratum of the audit sample.
REVIEW_SAMPLE_FRACTIONS = {"fraud": 0.90, "repeat_offender": 0.16, "other": 0.012}


def get_first_successful_scores(
    score_log_df: DataFrame, key: Sequence[str] = ("txn_id",)
) -> DataFrame:
    """Return the first successful scoring response per ``key`` (by default, per transaction), without rounding."""
    return first_per_key(
        score_log_df.filter(is_valid_probability(col("probability"))),
        key,
        schemas.SCORE_ORDER,
    )


def with_logged_scores(
    transactions_df: DataFrame, score_log_df: DataFrame
) -> DataFrame:
    """Add logged scores to transactions. Both sides are deduplicated by ``txn_id``, so the join needs no shuffle."""
    scores_df = get_first_successful_scores(score_log_df).select(
        "txn_id", to_score("probability").alias("probability")
    )
    return transactions_df.join(scores_df, "txn_id", "left")


def filter_alerted_transactions(scored_df: DataFrame) -> DataFrame:
    """Return the transactions that raise an alert, with their ``risk_level``."""
    score = col("probability")
    return scored_df.filter(is_alert(score)).withColumn("risk_level", risk_level(score))


def build_alerts_table(scored_df: DataFrame) -> DataFrame:
    """Build the gold alerts table. ``alert_id`` is a hash of ``txn_id``, so it is stable across reruns."""
    alerts_df = filter_alerted_transactions(scored_df).withColumns(
        {"alert_id": sha2("txn_id", 256), "alert_time": col("event_time")}
    )
    return alerts_df.select(*schemas.ALERTS.names)


def compute_daily_indicators(scored_df: DataFrame, report_date: date) -> DataFrame:
    """Compute daily confusion counts for the 30 days ending on ``report_date``. Unscored fraud is a false negative."""
    start_date = report_date - timedelta(days=INDICATOR_DAYS - 1)
    is_fraud = col("is_fraud")
    has_alert = is_alert(col("probability"))
    counts_df = (
        scored_df.filter(col("event_date").between(start_date, report_date))
        .groupBy("event_date")
        .agg(
            count_if(is_fraud & has_alert).alias("true_positives"),
            count_if(~is_fraud & has_alert).alias("false_positives"),
            count_if(is_fraud & ~has_alert).alias("false_negatives"),
        )
    )
    day_offsets_df = scored_df.sparkSession.range(INDICATOR_DAYS, numPartitions=1)
    calendar_df = day_offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("event_date")
    )
    return calendar_df.join(counts_df, "event_date", "left").fillna(0)


def flag_repeat_offenders(scored_df: DataFrame) -> DataFrame:
    """Return each transaction's repeat offender flag and alert history, from its customer's strictly earlier alerts."""
    has_alert = is_alert(col("probability"))
    history_df = BY_CUSTOMER.annotate(
        scored_df,
        alerts=older(F.sum, has_alert.cast("int")),
        last_alert_time=older(F.max, when(has_alert, col("event_time"))),
    )
    prior_alerts = zeroifnull("alerts")
    return history_df.select(
        "txn_id",
        "customer_id",
        prior_alerts.alias("prior_alerts"),
        "last_alert_time",
        (prior_alerts >= REPEAT_ALERTS).alias("repeat_offender"),
    )


def find_repeat_offenders(alerts_df: DataFrame) -> DataFrame:
    """Return customers with three or more alerts across all dates, with the count in ``alerts``."""
    return (
        alerts_df.groupBy("customer_id")
        .agg(count("*").alias("alerts"))
        .filter(col("alerts") >= REPEAT_ALERTS)
    )


def sample_for_review(transactions_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Draw a deterministic stratified audit sample, keeping each transaction with its stratum's probability."""
    is_fraud = col("is_fraud")
    draw = deterministic_uniform("txn_id", "review sample")
    # Filter before the repeat offender join: most legitimate rows have a draw above both non-fraud fractions.
    candidates_df = transactions_df.filter(
        is_fraud
        | (
            draw
            < max(
                REVIEW_SAMPLE_FRACTIONS["repeat_offender"],
                REVIEW_SAMPLE_FRACTIONS["other"],
            )
        )
    )
    stratum = (
        when(is_fraud, "fraud")
        .when(col("alerts").isNotNull(), "repeat_offender")
        .otherwise("other")
    )
    keep_probability = coalesce(
        *[
            when(stratum == name, fraction)
            for name, fraction in REVIEW_SAMPLE_FRACTIONS.items()
        ]
    )
    return (
        lookup_join(candidates_df, find_repeat_offenders(alerts_df), "customer_id")
        .filter(draw < keep_probability)
        .select(
            "txn_id",
            "customer_id",
            stratum.alias("stratum"),
            keep_probability.alias("keep_probability"),
        )
    )


def build_case_sheet(scored_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Enrich each alert with its merchant name, the customer's prior 24-hour activity and its daily queue position."""
    one, amount = lit(1), col("amount")
    history_df = BY_CUSTOMER.annotate(
        scored_df,
        count_before=older(F.sum, one),
        count_expired=older(F.sum, one, CASE_LOOKBACK),
        spend_before=older(F.sum, amount),
        spend_expired=older(F.sum, amount, CASE_LOOKBACK),
    )
    alert_cols = [
        "txn_id",
        "customer_id",
        "event_time",
        "amount",
        "probability",
        "risk_level",
    ]
    cases_df = filter_alerted_transactions(history_df).select(
        *alert_cols,
        "merchant_id",
        "event_date",
        (zeroifnull("count_before") - zeroifnull("count_expired")).alias(
            "transactions_24h"
        ),
        (zeroifnull("spend_before") - zeroifnull("spend_expired"))
        .cast(schemas.MONEY_TOTAL)
        .alias("amount_24h"),
        (-col("probability")).alias("riskiest_first"),
        (-amount).alias("largest_first"),
    )
    queue_timeline = Timeline(
        ["event_date"], ["riskiest_first", "largest_first", "txn_id"]
    )
    return (
        queue_timeline.annotate(
            materialize(cases_df), queue_position=so_far(F.sum, one)
        )
        .join(
            merchants_df.select("merchant_id", "merchant_name"), "merchant_id", "left"
        )
        .select(
            *alert_cols,
            "merchant_name",
            "transactions_24h",
            "amount_24h",
            "queue_position",
        )
    )


def escalations(alerts_df: DataFrame) -> DataFrame:
    """Return alerts that are at least a customer's third in seven days, with the window's count, mean and max risk.

    A rolling maximum cannot be computed by subtracting expired values. Instead, time is bucketed into
    seven-day blocks, so an alert's window is a prefix (head) of its own block plus a suffix (tail) of the
    previous one. Both are plain running aggregates, with the tail computed in reverse order.
    """
    window_micros = lit(to_micros(ESCALATION_WINDOW))
    offset = pmod(unix_micros("event_time"), window_micros)
    bucketed_df = alerts_df.withColumns(
        {"block": unix_micros("event_time") - offset, "reversed": -offset}
    )
    scaled_score = to_scaled_score(col("probability"))
    head_df = Timeline(["customer_id", "block"], schemas.EVENT_ORDER).annotate(
        bucketed_df,
        head_count=so_far(F.sum, lit(1)),
        head_sum=so_far(F.sum, scaled_score),
        head_max=so_far(F.max, scaled_score),
    )

    next_block = (col("block") + window_micros).alias("block")
    tail_df = bucketed_df.select(
        "customer_id", "txn_id", "reversed", next_block, scaled_score.alias("carried")
    )
    tail_score = col("carried")
    windowed_df = Timeline(["customer_id", "block"], ["reversed", "txn_id"]).annotate(
        head_df.unionByName(tail_df, allowMissingColumns=True),
        tail_count=up_to_now(F.sum, tail_score.isNotNull().cast("int")),
        tail_sum=up_to_now(F.sum, zeroifnull(tail_score)),
        tail_max=up_to_now(F.max, tail_score),
    )
    alert_count = col("head_count") + col("tail_count")
    return windowed_df.filter(alert_count >= REPEAT_ALERTS).select(
        *alerts_df.columns,
        alert_count.alias("alerts_7d"),
        (
            (col("head_sum") + col("tail_sum")) / (alert_count * SCORE_SCALE_FACTOR)
        ).alias("mean_risk"),
        (greatest("head_max", "tail_max") / SCORE_SCALE_FACTOR).alias("max_risk"),
    )
