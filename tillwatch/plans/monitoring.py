"""Model monitoring: performance metrics from the deployed scoring service's log, and feature drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    ln,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import millis_between, utc_date
from tillwatch.functions.numbers import amount_total, percent, approx_quantiles
from tillwatch.functions.risk import (
    SCORE_SCALE_FACTOR,
    is_alert,
    is_valid_probability,
    risk_level,
    to_scaled_score,
    to_score,
)
from tillwatch.operators.curves import compute_auc_metrics
from tillwatch.operators.isotonic import with_isotonic_fit
from tillwatch.operators.timeline import Timeline, running_exclusive, overall
from tillwatch.plans import features
from tillwatch.plans.alerts import get_first_successful_scores
from tillwatch.schemas import EVENT_ORDER, MONEY_TOTAL, SCORE_ORDER
from tillwatch.sources.scratch import materialize

DRIFT_BINS = 10

# Number of cards the fraud team can review per day.
DAILY_CAPACITY = 100


def auc_by_version(transactions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Compute the exact AUC-PR and AUC-ROC of each model version."""
    return compute_auc_metrics(
        _join_scores_by_version(transactions, score_log), ["model_version"]
    )


def compute_calibration(transactions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Compare the mean score with the observed fraud rate per model version, in ten equal-width score bins."""
    scored = _join_scores_by_version(transactions, score_log).withColumn(
        "score", to_score("probability")
    )
    score = col("score")
    label = col("is_fraud").cast("int")
    score_bin = least(
        floor(to_scaled_score(score) * 10 / SCORE_SCALE_FACTOR), lit(9)
    ).cast("int")
    return scored.groupBy("model_version", score_bin.alias("band")).agg(
        count("*").alias("scored"),
        F.sum(label).alias("frauds"),
        avg(score).alias("mean_score"),
        avg(label).alias("fraud_share"),
        avg(F.pow(score - label, 2)).alias("brier"),
    )


def recalibrate_scores(transactions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Map each model version's scores to non-decreasing calibrated fraud probabilities by isotonic regression.

    Scores have four decimal places, so each version has at most 10,001 points to fit, regardless of row count.
    """
    per_score = (
        _join_scores_by_version(transactions, score_log)
        .groupBy("model_version", to_score("probability").alias("score"))
        .agg(count("*").alias("scored"), count_if("is_fraud").alias("frauds"))
    )
    fitted = with_isotonic_fit(
        per_score, "model_version", order="score", part="frauds", whole="scored"
    )
    return fitted.withColumnRenamed("share", "calibrated_probability")


def _join_scores_by_version(transactions: DataFrame, score_log: DataFrame) -> DataFrame:
    return transactions.join(
        get_first_successful_scores(score_log, ["txn_id", "model_version"]), "txn_id"
    )


def compute_tier_transitions(
    transactions: DataFrame, score_log: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Summarize risk tier transitions for transactions scored by both model versions."""

    def first_score(version: str) -> Column:
        response = when(
            col("model_version") == version, struct(*SCORE_ORDER, "probability")
        )
        return to_score(F.min(response)["probability"])

    def to_risk_tier(score_column: str) -> Column:
        return coalesce(risk_level(col(score_column)), lit("NONE"))

    scores = (
        score_log.filter(
            col("model_version").isin(old_version, new_version)
            & is_valid_probability(col("probability"))
        )
        .groupBy("txn_id")
        .agg(
            first_score(old_version).alias("old_score"),
            first_score(new_version).alias("new_score"),
        )
    )
    return (
        transactions.join(scores.dropna(), "txn_id")
        .groupBy(
            to_risk_tier("old_score").alias(f"{old_version}_level"),
            to_risk_tier("new_score").alias(f"{new_version}_level"),
        )
        .agg(
            count("*").alias("transactions"),
            count_if("is_fraud").alias("frauds"),
            amount_total(col("is_fraud")).alias("fraud_amount"),
            count_if(col("new_score") > col("old_score")).alias(
                f"higher_in_{new_version}"
            ),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix and detected fraud amount for every alert threshold from 0 to 100 percent."""
    score_pct = floor(
        to_scaled_score(col("probability")) * 100 / SCORE_SCALE_FACTOR
    ).cast("int")
    histogram = (
        scored.filter("probability IS NOT NULL")
        .groupBy(score_pct.alias("threshold_pct"))
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("legitimate"),
            amount_total(col("is_fraud")).alias("fraud_amount"),
        )
    )
    thresholds = scored.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    # Unpartitioned windows are safe here because they cover only the 101 threshold rows.
    at_or_above = Window.orderBy(desc("threshold_pct")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    below = at_or_above.rowsBetween(1, Window.unboundedFollowing)
    counts = (
        thresholds.join(histogram, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("frauds").over(at_or_above).alias("true_positives"),
            F.sum("legitimate").over(at_or_above).alias("false_positives"),
            zeroifnull(F.sum("frauds").over(below)).alias("false_negatives"),
            zeroifnull(F.sum("legitimate").over(below)).alias("true_negatives"),
            F.sum("fraud_amount")
            .over(at_or_above)
            .cast(MONEY_TOTAL)
            .alias("caught_amount"),
        )
    )
    true_positives = col("true_positives")
    return counts.withColumns(
        {
            "recall_pct": percent(
                true_positives, true_positives + col("false_negatives")
            ),
            "precision_pct": percent(
                true_positives, true_positives + col("false_positives")
            ),
        }
    )


def card_precision(scored: DataFrame, capacity: int = DAILY_CAPACITY) -> DataFrame:
    """Compute precision and recall of the ``capacity`` highest-scoring cards for each date with scores.

    This is the card precision of Dal Pozzolo et al., "Credit Card Fraud Detection: A Realistic Modeling
    and a Novel Learning Strategy" (2018): analysts call cardholders, so a card counts once per day.
    """
    daily_cards = materialize(
        scored.groupBy("event_date", "card_hash").agg(
            F.max("probability").alias("score"), bool_or("is_fraud").alias("defrauded")
        )
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy(desc("score"), "card_hash")
    )
    top_cards = (
        daily_cards.filter("score IS NOT NULL")
        .withColumn("place", rank)
        .filter(col("place") <= capacity)
    )
    top_card_stats = top_cards.groupBy("event_date").agg(
        count("*").alias("checked_cards"),
        F.min("score").alias("lowest_score"),
        count_if("defrauded").alias("found_cards"),
    )
    totals = daily_cards.groupBy("event_date").agg(
        count_if("defrauded").alias("defrauded_cards")
    )
    return top_card_stats.join(totals, "event_date").withColumns(
        {
            "precision_pct": percent(col("found_cards"), col("checked_cards")),
            "recall_pct": percent(col("found_cards"), col("defrauded_cards")),
        }
    )


def detection_delay(scored: DataFrame) -> DataFrame:
    """Compute each defrauded card's delay from first fraud to first alerted fraud, or null if none was alerted.

    ``preventable_frauds`` and ``preventable_amount`` cover fraud strictly after that alert, which
    blocking the card would have prevented.
    """
    alert_time = when(is_alert(col("probability")), col("event_time"))
    frauds = Timeline(["card_hash"], EVENT_ORDER).annotate(
        scored.filter("is_fraud"), alerted=overall(F.min, alert_time)
    )
    is_preventable = col("event_time") > col("alerted")
    return frauds.groupBy("card_hash").agg(
        F.min("event_time").alias("first_fraud_time"),
        F.min("alerted").alias("first_alert_time"),
        millis_between(F.min("event_time"), F.min("alerted")).alias("delay_ms"),
        count("*").alias("frauds"),
        amount_total().alias("fraud_amount"),
        count_if(is_preventable).alias("preventable_frauds"),
        amount_total(is_preventable).alias("preventable_amount"),
    )


def find_scoring_gaps(transactions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Reconcile transactions with the score log.

    Reports transactions that arrived since the log began but have no response (``never_scored``), those
    with only failed responses (``only_failed``), and orphaned responses (``no_transaction``).
    """
    response_stats = score_log.groupBy("txn_id").agg(
        count_distinct("score_id").alias("replies"),
        bool_or(is_valid_probability(col("probability"))).alias("succeeded"),
    )
    log_start = score_log.agg(F.min("scored_at")).scalar()
    gap_type = (
        when(col("arrived_at").isNull(), "no_transaction")
        .when(~col("succeeded"), "only_failed")
        .when(
            col("replies").isNull() & (col("arrived_at") >= log_start), "never_scored"
        )
    )
    return (
        transactions.join(response_stats, "txn_id", "full")
        .select(
            "txn_id",
            gap_type.alias("problem"),
            zeroifnull("replies").alias("replies"),
            "amount",
        )
        .filter("problem IS NOT NULL")
    )


def compute_latency_quantiles(
    transactions: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Compute daily quantiles of the latency from a transaction's arrival to its first successful response."""
    return (
        transactions.join(get_first_successful_scores(score_log), "txn_id")
        .filter("scored_at >= arrived_at")
        .withColumn("latency", millis_between("arrived_at", "scored_at"))
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "model_version")
        .agg(
            count("*").alias("scored"),
            *approx_quantiles("latency", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("latency").alias("max_ms"),
        )
    )


def feature_drift(feature_rows: DataFrame, is_recent: Column) -> DataFrame:
    """Compute each feature's population stability index (PSI) for recent rows, with the rest as the baseline.

    Bin edges are the baseline's exact deciles. A value's decile depends on the number of baseline
    values below it, so one cumulative count over the distinct values assigns every bin.
    """
    values = feature_rows.select(
        is_recent.alias("recent"),
        *[col(name).cast("double") for name in features.FEATURE_NAMES],
    )
    value_counts = materialize(
        values.unpivot("recent", list(features.FEATURE_NAMES), "feature_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature_name", "value")
        .agg(
            count_if(~col("recent")).alias("baseline"),
            count_if("recent").alias("recent"),
        )
    )
    ranked = Timeline(["feature_name"], ["value"]).annotate(
        value_counts,
        below=running_exclusive(F.sum, col("baseline")),
        size=overall(F.sum, col("baseline")),
    )
    last_bin = DRIFT_BINS - 1
    deciles = ranked.withColumn(
        "decile",
        expr(
            f"least(zeroifnull(below) * {DRIFT_BINS} div nullif(size, 0), {last_bin})"
        ),
    )
    # Add the last bin explicitly, since it counts even when empty. All other bins contain their own cut point.
    last_bin_rows = feature_rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(features.FEATURE_NAMES))).alias("feature_name"),
        lit(last_bin).alias("decile"),
    )
    bin_counts = (
        deciles.unionByName(last_bin_rows, allowMissingColumns=True)
        .groupBy("feature_name", "decile")
        .agg(
            *[
                zeroifnull(F.sum(period)).alias(period)
                for period in ("baseline", "recent")
            ]
        )
    )
    return _population_stability_index(bin_counts)


def _population_stability_index(bin_counts: DataFrame) -> DataFrame:
    def smoothed_proportion(period: str) -> Column:
        smoothed = col(period) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature_name"))

    proportions = bin_counts.withColumns(
        {"was": smoothed_proportion("baseline"), "now": smoothed_proportion("recent")}
    )
    psi = F.sum((col("now") - col("was")) * ln(col("now") / col("was")))
    return proportions.groupBy("feature_name").agg(
        F.sum("baseline").alias("baseline_rows"),
        F.sum("recent").alias("recent_rows"),
        count("*").cast("int").alias("bins"),
        when((F.sum("baseline") > 0) & (F.sum("recent") > 0), psi).alias("psi"),
    )
