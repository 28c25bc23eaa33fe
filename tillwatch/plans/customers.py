"""Customer profiles and device usage history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, struct, when

from tillwatch import schemas
from tillwatch.functions.geo import has_position, location_point
from tillwatch.functions.numbers import Moments, amount_cents, squared_cents
from tillwatch.operators.keyed import lookup_join
from tillwatch.operators.timeline import Timeline, so_far
from tillwatch.plans.features import is_marked_new_device
from tillwatch.sources.scratch import materialize


def has_device() -> Column:
    """Return whether ``device_id`` is neither null nor empty. The result is never null."""
    return (col("device_id") != "").eqNullSafe(True)


def build_profiles(transactions: DataFrame) -> DataFrame:
    """Return each customer's spend statistics, most used device and last known position.

    The first aggregation uses grouping sets on (customer, card) and (customer, device); the second
    rolls those up per customer. Neither buffers a customer's transactions in memory.
    """
    location = when(
        has_position(location_point()), struct(*schemas.EVENT_ORDER, "lat", "lon")
    )
    grouping_sets = [["customer_id", "card_hash"], ["customer_id", "device_id"]]
    subtotals = transactions.groupingSets(
        grouping_sets, "customer_id", "card_hash", "device_id"
    ).agg(
        (grouping("card_hash") == 0).alias("is_card"),
        count("*").alias("uses"),
        F.sum(amount_cents()).alias("cents"),
        F.sum(squared_cents()).alias("squares"),
        F.max("event_time").alias("last_event_time"),
        F.max(location).alias("located"),
    )
    amount_stats = Moments(
        *[
            F.sum(when(col("is_card"), col(name)))
            for name in ("uses", "cents", "squares")
        ]
    )
    most_used_device = F.min(when(has_device(), struct(-col("uses"), "device_id")))
    return subtotals.groupBy("customer_id").agg(
        amount_stats.count.alias("transactions"),
        count_if("is_card").alias("cards"),
        amount_stats.mean.alias("mean_amount"),
        amount_stats.deviation.alias("std_amount"),
        F.max("last_event_time").alias("last_event_time"),
        most_used_device["device_id"].alias("usual_device"),
        F.max("located")["lat"].alias("last_lat"),
        F.max("located")["lon"].alias("last_lon"),
    )


def first_seen_devices(transactions: DataFrame) -> DataFrame:
    """Return each customer's first use of each device, along with the producer's new-device flag."""
    first_use = F.min(struct(*schemas.EVENT_ORDER, "is_fraud"))
    customer_devices = materialize(
        transactions.filter(has_device())
        .groupBy("customer_id", "device_id")
        .agg(
            first_use["txn_id"].alias("first_txn_id"),
            first_use["event_time"].alias("first_time"),
            first_use["is_fraud"].alias("first_was_fraud"),
            count("*").alias("uses"),
        )
    )
    by_first_use = Timeline(["customer_id"], ["first_time", "first_txn_id"])
    ranked = by_first_use.annotate(customer_devices, device_no=so_far(F.sum, lit(1)))
    customers_per_device = customer_devices.groupBy("device_id").agg(
        count("*").alias("device_customers")
    )
    return lookup_join(ranked, customers_per_device, "device_id").select(
        *ranked.columns, "device_customers", is_marked_new_device().alias("marked_new")
    )
