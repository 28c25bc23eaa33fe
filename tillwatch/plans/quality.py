"""Data quality audits for ingested data: malformed messages, suspect values and late events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    length,
    lit,
)

from tillwatch import schemas
from tillwatch.functions.clock import to_micros, micros_between, utc_date
from tillwatch.functions.geo import has_valid_position, location_point
from tillwatch.operators.timeline import Timeline, so_far
from tillwatch.plans import messages, silver, windows
from tillwatch.plans.customers import has_device


def audit_envelopes(topic_messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and keys per topic partition and decoding status."""
    key = col("message_key")
    body_bytes = greatest(length("message_value") - messages.ENVELOPE_BYTES, lit(0))
    return (
        messages.decode(topic_messages)
        .groupBy("topic_partition", "status")
        .agg(
            count("*").alias("messages"),
            F.sum(body_bytes).alias("body_bytes"),
            count_if(key.isNull()).alias("null_keys"),
            count_distinct(key).alias("distinct_keys"),
            count_if(col("readable") & ~key.eqNullSafe(messages.message_key())).alias(
                "wrong_keys"
            ),
        )
    )


def compute_daily_quality_metrics(arrivals: DataFrame, master: DataFrame) -> DataFrame:
    """Count the raw rows that fail each data quality check, per event date.

    Rows are pre-aggregated by merchant and category before joining the master table, so only their IDs are shuffled in full.
    """
    failure_conditions = {
        "negative_amounts": ~silver.is_valid(),
        "no_position": ~has_valid_position(location_point()),
        "no_device": ~has_device(),
        "channel_conflicts": expr(
            "channel != 'POS' AND (card_present OR terminal_id IS NOT NULL)"
        ),
    }
    dated_arrivals = silver.with_event_date(arrivals)
    per_merchant = dated_arrivals.groupBy("event_date", "merchant_id", "mcc").agg(
        count("*").alias("raw_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        count_if(col("event_time") > col("arrived_at")).alias("clock_ahead"),
    )
    known_merchants = master.select(
        "merchant_id", "category_mcc", lit(True).alias("listed")
    )
    failure_counts = (
        per_merchant.join(known_merchants, "merchant_id", "left")
        .groupBy("event_date")
        .agg(
            *[F.sum(name).alias(name) for name in failure_conditions],
            expr("sum(if(listed, 0, raw_rows)) AS unlisted_merchants"),
            expr("sum(if(category_mcc != mcc, raw_rows, 0)) AS mcc_mismatches"),
            F.sum("clock_ahead").alias("clock_ahead"),
        )
    )
    row_counts = dated_arrivals.groupBy("event_date").agg(
        count("*").alias("raw_rows"), count_distinct("txn_id").alias("distinct_txns")
    )
    return row_counts.join(failure_counts, "event_date")


def audit_late_arrivals(
    arrivals: DataFrame, allowed_lateness: timedelta = windows.WATERMARK_DELAY
) -> DataFrame:
    """Summarize how far events lag the maximum event time seen on arrival, per arrival date and channel."""
    annotated = Timeline([], schemas.ARRIVAL_ORDER).annotate(
        arrivals, newest=so_far(F.max, col("event_time"))
    )
    lag_micros = micros_between("event_time", "newest")
    is_late = lag_micros > to_micros(allowed_lateness)
    return annotated.groupBy(
        utc_date("arrived_at").alias("arrival_date"), "channel"
    ).agg(
        count("*").alias("arrivals"),
        count_if(lag_micros > 0).alias("out_of_order"),
        count_if(is_late).alias("late_rows"),
        count_if(is_late & col("is_fraud")).alias("late_frauds"),
        floor(F.max(lag_micros) / 1_000).alias("max_lag_ms"),
    )
