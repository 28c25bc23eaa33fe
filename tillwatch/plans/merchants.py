"""Merchant dimension, master table changes and rolling metrics derived from transactions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillwatch import schemas
from tillwatch.functions.numbers import rounded_ratio

# 2**13 registers give a HyperLogLog sketch a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def build_dimension(events: DataFrame) -> DataFrame:
    """Return distinct (merchant, category, country) combinations, using the merchant ID as the name.

    ``variants`` above 1 means a join on ``merchant_id`` would fan out; use
    :func:`get_latest_merchant_records` for one row per merchant.
    """
    combinations = events.select(
        "merchant_id", col("mcc").alias("category_mcc"), "country"
    ).distinct()
    variant_count = count("*").over(Window.partitionBy("merchant_id"))
    return combinations.withColumns(
        {"merchant_name": col("merchant_id"), "variants": variant_count}
    )


def get_latest_merchant_records(transactions: DataFrame) -> DataFrame:
    """Return one master record per merchant, built from its latest transaction."""
    latest = F.max(struct(*schemas.EVENT_ORDER, "mcc", "country")).alias("last")
    return (
        transactions.groupBy("merchant_id")
        .agg(latest)
        .selectExpr(
            "merchant_id",
            "merchant_id AS merchant_name",
            "last.mcc AS category_mcc",
            "last.country",
        )
    )


def compute_master_changes(master: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the rows to upsert into the master table, with their ``change_kind``. Existing names are preserved."""
    existing = master.select(
        "merchant_id",
        struct("merchant_name", "category_mcc", "country").alias("listed"),
    )
    is_new = col("listed").isNull()
    is_unchanged = expr(
        "listed.category_mcc <=> category_mcc AND listed.country <=> country"
    )
    return (
        get_latest_merchant_records(transactions)
        .join(existing, "merchant_id", "left")
        .filter(is_new | ~is_unchanged)
        .select(
            "merchant_id",
            when(is_new, col("merchant_name"))
            .otherwise(col("listed.merchant_name"))
            .alias("merchant_name"),
            "category_mcc",
            "country",
            when(is_new, "inserted").otherwise("updated").alias("change_kind"),
        )
    )


def with_category(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``category_mcc`` from the master table, or null for unmatched merchants."""
    return df.join(master.select("merchant_id", "category_mcc"), "merchant_id", "left")


def rolling_fraud_rate(transactions: DataFrame) -> DataFrame:
    """Compute the trailing 30-day fraud rate per merchant and active date, including that date."""
    daily = transactions.groupBy("merchant_id", "event_date").agg(
        count("*").alias("transactions"), count_if("is_fraud").alias("frauds")
    )
    window_30d = _trailing_days_window(30)
    rolling = daily.withColumns(
        {
            "transactions_30d": F.sum("transactions").over(window_30d),
            "frauds_30d": F.sum("frauds").over(window_30d),
        }
    )
    return rolling.withColumn(
        "fraud_rate_30d", rounded_ratio(col("frauds_30d"), col("transactions_30d"), 4)
    )


def card_exposure(transactions: DataFrame) -> DataFrame:
    """Estimate the trailing 7-day distinct card count per merchant and active date, including that date.

    Daily HyperLogLog sketches are merged, so even the busiest merchant needs only a few kilobytes per day.
    """
    # Cards are hashed first because a sketch ignores the empty string.
    daily = transactions.groupBy("merchant_id", "event_date").agg(
        count("*").alias("transactions"),
        hll_sketch_agg(xxhash64("card_hash"), _SKETCH_PRECISION).alias("cards"),
    )
    window_7d = _trailing_days_window(7)
    return daily.select(
        "merchant_id",
        "event_date",
        F.sum("transactions").over(window_7d).alias("transactions_7d"),
        hll_sketch_estimate(hll_union_agg("cards").over(window_7d)).alias("cards_7d"),
    )


def _trailing_days_window(days: int) -> WindowSpec:
    """Return a trailing window over a merchant's daily totals. Partitions are bounded at one row per date."""
    return (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
