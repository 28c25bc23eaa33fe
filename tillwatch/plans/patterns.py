"""Rule-based detection of known card fraud patterns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillwatch import schemas
from tillwatch.functions.clock import to_micros, micros_between, millis_between
from tillwatch.functions.geo import (
    MAX_PLAUSIBLE_KMH,
    distance_km,
    has_valid_position,
    location_point,
    speed_kmh,
)
from tillwatch.functions.numbers import amount_total, percent
from tillwatch.operators.keyed import lookup_join
from tillwatch.operators.timeline import Timeline, older, so_far
from tillwatch.plans.features import BY_CUSTOMER

# Card testing: the small-amount range, the maximum gap within a burst, and the minimum burst size.
SMALL_AMOUNT_RANGE = (1, 8)
MAX_BURST_GAP = timedelta(minutes=5)
MIN_BURST_SIZE = 3

# Outliers: the minimum multiple of the prior mean, and the minimum number of prior purchases.
OUTLIER_FACTOR = 8
OUTLIER_MIN_HISTORY = 3

# Shorter distances are treated as geolocation noise.
CLONE_MIN_KM = 100

# Lookback for a compromise before a card's first fraud, and the minimum exposed cards to flag a merchant.
EXPOSURE_WINDOW = timedelta(days=30)
MIN_EXPOSED_CARDS = 3

RULES = {
    "impossible_travel": f"geo_speed > {MAX_PLAUSIBLE_KMH}",
    "velocity": "vel_customer_5m >= 3",
    "high_amount": "z_amount_customer > 3",
    "new_device": "new_device = 1",
    "odd_hour": "odd_hour = 1",
}


def small_amount_bursts(transactions: DataFrame) -> DataFrame:
    """Find bursts of small payments per customer, sessionized with a maximum gap of five minutes."""
    small_payments = transactions.filter(col("amount").between(*SMALL_AMOUNT_RANGE))
    lagged = BY_CUSTOMER.annotate(small_payments, previous=BY_CUSTOMER.previous())
    is_same_burst = (
        micros_between("previous.event_time", "event_time") <= to_micros(MAX_BURST_GAP)
    ).eqNullSafe(True)
    sessionized = BY_CUSTOMER.annotate(
        lagged, first_time=so_far(F.max, when(~is_same_burst, col("event_time")))
    )
    bursts = sessionized.groupBy("customer_id", "first_time").agg(
        F.max("event_time").alias("last_time"),
        F.count("*").alias("transactions"),
        count_distinct("merchant_id").alias("merchants"),
        amount_total().alias("amount_total"),
        count_if("is_fraud").alias("frauds"),
    )
    return bursts.filter(col("transactions") >= MIN_BURST_SIZE)


def high_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Find purchases of at least eight times the mean of the customer's strictly earlier ones, using exact arithmetic."""
    amount = col("amount")
    count = col("prior_transactions")
    spend = col("prior_spend")
    annotated = BY_CUSTOMER.annotate(
        transactions,
        prior_transactions=older(F.sum, lit(1)),
        prior_spend=older(F.sum, amount),
    )
    mean = spend.cast("double") / count
    return annotated.filter(
        (count >= OUTLIER_MIN_HISTORY)
        & (spend > 0)
        & (amount * count >= spend * OUTLIER_FACTOR)
    ).select(
        *schemas.FEATURE_KEYS.names,
        amount,
        count,
        mean.alias("prior_mean"),
        (amount / mean).alias("ratio"),
        "is_fraud",
    )


def cloned_card_trips(transactions: DataFrame) -> DataFrame:
    """Find impossible travel between consecutive geolocated transactions on a card, regardless of customer."""
    by_card = Timeline(["card_hash"], schemas.EVENT_ORDER)
    current = location_point()
    previous = col("previous")
    lagged = by_card.annotate(
        transactions.filter(has_valid_position(current)),
        previous=by_card.previous("lat", "lon"),
    )
    distance = distance_km(previous, current)
    speed = speed_kmh(distance, previous, current)
    return lagged.filter(
        (distance >= CLONE_MIN_KM) & coalesce(speed > MAX_PLAUSIBLE_KMH, lit(True))
    ).select(
        "card_hash",
        "txn_id",
        previous["txn_id"].alias("previous_txn_id"),
        distance.alias("distance_km"),
        millis_between(previous["event_time"], "event_time").alias("elapsed_ms"),
        speed.alias("speed_kmh"),
    )


def common_points_of_purchase(transactions: DataFrame) -> DataFrame:
    """Find merchants where several cards were used legitimately in the 30 days before their first fraud."""
    first_frauds = (
        transactions.filter("is_fraud")
        .groupBy("card_hash")
        .agg(F.min("event_time").alias("breach_time"))
    )
    is_exposed = micros_between("event_time", "breach_time").between(
        1, to_micros(EXPOSURE_WINDOW)
    )
    legitimate_txns = lookup_join(
        transactions.filter("NOT is_fraud"), first_frauds, "card_hash"
    )
    per_merchant = legitimate_txns.groupBy("merchant_id").agg(
        count_distinct("card_hash").alias("cards"),
        count_distinct(when(is_exposed, col("card_hash"))).alias("exposed_cards"),
    )
    flagged_merchants = per_merchant.filter(col("exposed_cards") >= MIN_EXPOSED_CARDS)
    return flagged_merchants.withColumn(
        "exposed_share", col("exposed_cards") / col("cards")
    )


def rule_performance(labelled_features: DataFrame) -> DataFrame:
    """Compute hits, precision and recall for each of :data:`RULES` and the combined ``any`` rule in a single pass."""
    matched_rule_count = sum(
        expr(condition).cast("int") for condition in RULES.values()
    )
    conditions = {name: expr(condition) for name, condition in RULES.items()} | {
        "any": matched_rule_count > 0
    }
    flags = labelled_features.select(
        "is_fraud",
        (matched_rule_count == 1).alias("alone"),
        *[is_hit.alias(name) for name, is_hit in conditions.items()],
    )
    is_fraud = col("is_fraud")
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(name).alias("hits"),
            count_if(col(name) & is_fraud).alias("fraud_hits"),
            count_if(col(name) & is_fraud & col("alone")).alias("sole_fraud_hits"),
        )
        for name in conditions
    ]
    totals = flags.agg(
        array(*rule_counts).alias("tallies"), count_if(is_fraud).alias("frauds")
    )
    metrics = {
        "precision_pct": percent(col("fraud_hits"), col("hits")),
        "recall_pct": percent(col("fraud_hits"), col("frauds")),
    }
    return (
        totals.select(inline("tallies"), "frauds").withColumns(metrics).drop("frauds")
    )
