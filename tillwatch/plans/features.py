"""The nine risk features of a transaction.

======================= ===========================================================================
``log_amount``          ln(amount + 1)
``vel_customer_5m``     customer transaction count in the last 5 minutes, bounds inclusive
``sum_customer_60m``    customer spend in the last 60 minutes; null if it overflows decimal(12,2)
``z_amount_customer``   z-score of the amount against the customer's mean and standard deviation
``geo_distance``        km from the customer's previous transaction; 0 if either has no position
``geo_speed``           implied speed over that distance in km/h; 0 if no time elapsed
``merchant_fraud_rate`` fraction of the merchant's transactions that are fraudulent
``new_device``          1 if the producer marked the device as new
``odd_hour``            1 between 00:00 and 06:00 UTC
======================= ===========================================================================
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from tillwatch import schemas
from tillwatch.functions.clock import utc_hour
from tillwatch.functions.geo import distance_km, location_point, speed_kmh
from tillwatch.functions.numbers import (
    Moments,
    amount_cents,
    rounded_ratio,
    squared_cents,
)
from tillwatch.operators.keyed import materialized_lookup_join, anti_join
from tillwatch.operators.sieve import Sieve, prefilter_by_keys
from tillwatch.operators.timeline import (
    Aggregate,
    RunningAggregate,
    Timeline,
    older,
    overall,
    up_to_now,
)
from tillwatch.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

FEATURE_NAMES = tuple(schemas.MODEL_INPUTS.names)

# Feature parameters: the two lookback windows, the epsilon that keeps a z-score finite, the substring
# producers use to mark a new device, and the exclusive upper bound for odd_hour.
VELOCITY_WINDOW = timedelta(minutes=5)
SPEND_WINDOW = timedelta(minutes=60)
STDDEV_FLOOR = 0.001
NEW_DEVICE_MARKER = "NUEVO"
FIRST_USUAL_HOUR = 6

BY_CUSTOMER = Timeline(["customer_id"], schemas.EVENT_ORDER)
BY_MERCHANT = Timeline(["merchant_id"], schemas.EVENT_ORDER)

RunningAggregateFactory = Callable[[Aggregate, Column], RunningAggregate]


def materialize_sources(transactions: DataFrame) -> DataFrame:
    """Materialize the feature source columns so that later passes do not repeat the deduplication."""
    return materialize(
        transactions.select(*schemas.FEATURE_SOURCES.names),
        compression=HIGH_COMPRESSION_CODEC,
    )


def with_hindsight(transactions: DataFrame) -> DataFrame:
    """Add features for analysis: the z-score and merchant fraud rate use the full history, including future rows.

    The input is scanned more than once, so prefer passing the result of :func:`materialize_sources`.
    """
    return _with_overall_fraud_rate(with_customer_features(transactions), transactions)


def point_in_time(transactions: DataFrame) -> DataFrame:
    """Add point-in-time features for training: no row depends on its own label or on a later transaction.

    The input is scanned more than once, so prefer passing the result of :func:`materialize_sources`.
    """
    aggregates = merchant_aggregates(lit(1), col("is_fraud").cast("int"))
    return with_merchant_fraud_rate(
        BY_MERCHANT.annotate(
            with_customer_features(transactions, older), transactions, **aggregates
        )
    )


def compute_feature_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the :func:`with_hindsight` rows inserted or updated by ``incoming``, with their ``change_kind``.

    ``stored`` holds the features and their source columns, so the raw history is not needed. Only customers in
    ``incoming``, plus a few prefilter false positives, are recomputed; elsewhere only the merchant fraud rate can change.
    """
    source_columns = schemas.FEATURE_SOURCES.names
    feature_struct = struct(*FEATURE_NAMES)
    existing_rows = stored.select(*source_columns, feature_struct.alias("old"))
    new_rows = materialize(
        anti_join(incoming, prefilter_by_keys(stored, incoming, ["txn_id"]), ["txn_id"])
    )
    all_rows = existing_rows.unionByName(new_rows, allowMissingColumns=True)
    customer_filter = Sieve.of(incoming, ["customer_id"], stored)
    has_customer = isnotnull("customer_id")
    recomputed = with_customer_features(
        customer_filter.candidates(all_rows.filter(has_customer))
    )
    reused = customer_filter.others(existing_rows.filter(has_customer)).unionByName(
        existing_rows.filter(~has_customer)
    )
    return (
        _with_overall_fraud_rate(
            recomputed.unionByName(
                reused.select("*", "old.*").drop("merchant_fraud_rate")
            ),
            all_rows,
        )
        .filter(~feature_struct.eqNullSafe(col("old")))
        .select(
            *source_columns,
            *FEATURE_NAMES,
            when(isnull("old"), "inserted").otherwise("updated").alias("change_kind"),
        )
    )


def compute_online_offline_skew(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Compare the streaming value with the batch-recomputed value for each transaction and feature."""
    values = array(*[col(name).cast("double") for name in FEATURE_NAMES])
    joined = online.select(
        *schemas.FEATURE_KEYS.names, values.alias("live_value")
    ).join(offline.select("txn_id", values.alias("batch_value")), "txn_id")
    value_pairs = arrays_zip(
        lit(list(FEATURE_NAMES)).alias("feature_name"), "live_value", "batch_value"
    )
    exploded = joined.select(*schemas.FEATURE_KEYS.names, inline(value_pairs))
    return exploded.withColumn(
        "differs", ~col("live_value").eqNullSafe(col("batch_value"))
    )


def with_customer_features(
    transactions: DataFrame, baseline_frame: RunningAggregateFactory = overall
) -> DataFrame:
    """Add all features except ``merchant_fraud_rate``, using one shuffle and one sort."""
    annotated = BY_CUSTOMER.annotate(
        transactions,
        previous=BY_CUSTOMER.previous("lat", "lon"),
        **activity_aggregates(up_to_now, lit(1), col("amount")),
        **baseline_aggregates(baseline_frame, lit(1), amount_cents(), squared_cents()),
    )
    return with_transaction_features(with_activity_features(annotated))


def with_travel_features(transactions: DataFrame) -> DataFrame:
    """Add only ``geo_distance`` and ``geo_speed``."""
    annotated = BY_CUSTOMER.annotate(
        transactions, previous=BY_CUSTOMER.previous("lat", "lon")
    )
    return annotated.withColumns(travel_feature_exprs(col("previous"))).drop("previous")


def travel_feature_exprs(origin: Column) -> dict[str, Column]:
    """Return ``geo_distance`` and ``geo_speed`` expressions from an earlier location to the current row's."""
    destination = location_point()
    distance = coalesce(distance_km(origin, destination), lit(0.0))
    speed = coalesce(speed_kmh(distance, origin, destination), lit(0.0))
    return {"geo_distance": F.round(distance, 2), "geo_speed": F.round(speed, 2)}


def activity_aggregates(
    frame: RunningAggregateFactory, count: Column, amount: Column
) -> dict[str, RunningAggregate]:
    """Return the running totals for :func:`with_activity_features`. ``frame`` sets the windows' upper bound."""
    return {
        "count_now": frame(F.sum, count),
        "count_expired": older(F.sum, count, VELOCITY_WINDOW),
        "spend_now": frame(F.sum, amount),
        "spend_expired": older(F.sum, amount, SPEND_WINDOW),
    }


def with_activity_features(df: DataFrame) -> DataFrame:
    """Derive velocity, spend and travel features from :func:`activity_aggregates` and the ``previous`` location."""
    rolling_features = {
        "vel_customer_5m": col("count_now") - zeroifnull("count_expired"),
        "sum_customer_60m": (col("spend_now") - zeroifnull("spend_expired")).try_cast(
            schemas.MONEY
        ),
    }
    return df.withColumns(
        rolling_features | travel_feature_exprs(col("previous"))
    ).drop("count_now", "count_expired", "spend_now", "spend_expired", "previous")


def baseline_aggregates(
    frame: RunningAggregateFactory, count: Column, cents: Column, squares: Column
) -> dict[str, RunningAggregate]:
    """Return the totals for :func:`with_transaction_features`. ``frame`` selects the customer's baseline rows."""
    return {
        "usual_count": frame(F.sum, count),
        "usual_cents": frame(F.sum, cents),
        "usual_squares": frame(F.sum, squares),
    }


def with_transaction_features(df: DataFrame) -> DataFrame:
    """Add the z-score from :func:`baseline_aggregates`, and the three features that need no history."""
    baseline = Moments(col("usual_count"), col("usual_cents"), col("usual_squares"))
    z_score = baseline.above_mean(amount_cents()) / (baseline.deviation + STDDEV_FLOOR)
    feature_exprs = {
        "log_amount": F.round(log1p("amount"), 4),
        "z_amount_customer": F.round(coalesce(z_score, lit(0.0)), 4),
        "new_device": is_marked_new_device().cast("int"),
        "odd_hour": (utc_hour("event_time") < FIRST_USUAL_HOUR).cast("int"),
    }
    return df.withColumns(feature_exprs).drop(
        "usual_count", "usual_cents", "usual_squares"
    )


def merchant_aggregates(
    count: Column, fraud_count: Column
) -> dict[str, RunningAggregate]:
    """Return the totals for :func:`with_merchant_fraud_rate`, over the merchant's strictly earlier rows."""
    return {
        "merchant_count": older(F.sum, count),
        "merchant_frauds": older(F.sum, fraud_count),
    }


def with_merchant_fraud_rate(df: DataFrame) -> DataFrame:
    """Replace ``merchant_frauds`` and ``merchant_count`` with ``merchant_fraud_rate`` (0 if there is no history)."""
    rate = zeroifnull(rounded_ratio(col("merchant_frauds"), col("merchant_count"), 4))
    return df.withColumn("merchant_fraud_rate", rate).drop(
        "merchant_frauds", "merchant_count"
    )


def is_marked_new_device() -> Column:
    """Return whether the producer marked the device as new. The result is never null."""
    return col("device_id").contains(NEW_DEVICE_MARKER).eqNullSafe(True)


def _with_overall_fraud_rate(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add each merchant's fraud rate over ``transactions``, which must include ``df``. The lookup omits zero rates."""
    totals = transactions.groupBy("merchant_id").agg(
        F.count("*").alias("merchant_count"),
        count_if("is_fraud").alias("merchant_frauds"),
    )
    joined = materialized_lookup_join(
        df,
        with_merchant_fraud_rate(totals).filter("merchant_fraud_rate > 0"),
        "merchant_id",
    )
    rate = when(isnotnull("merchant_id"), zeroifnull("merchant_fraud_rate"))
    return joined.withColumn("merchant_fraud_rate", rate)
