"""Exact areas under the precision-recall and ROC curves, for many groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from tillwatch.operators.timeline import Timeline, so_far
from tillwatch.sources.scratch import materialize


def compute_auc_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored``, ``frauds``, ``auc_pr`` and ``auc_roc`` per group from ``probability`` and ``is_fraud``.

    Every distinct probability is a threshold on both curves, with no binning, and areas use the
    trapezoidal rule. The precision-recall curve starts at the precision of its first point. Both AUCs
    are null if either class is absent.
    """
    thresholds_df = scored_df.groupBy(
        *group_cols, (-col("probability")).alias("descending")
    ).agg(count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
    row_count = col("rows")
    fraud_count = col("frauds")
    curve_df = Timeline(group_cols, ["descending"]).annotate(
        materialize(thresholds_df),
        flagged=so_far(F.sum, row_count),
        caught=so_far(F.sum, fraud_count),
    )
    predicted_positives = col("flagged")
    true_positives = col("caught")
    precision = true_positives / predicted_positives
    previous_precision = coalesce(
        try_divide(true_positives - fraud_count, predicted_positives - row_count),
        precision,
    )
    totals_df = curve_df.groupBy(*group_cols).agg(
        F.sum(row_count).alias("scored"),
        F.sum(fraud_count).alias("frauds"),
        F.sum(fraud_count * (precision + previous_precision) / 2).alias("pr_area"),
        F.sum((row_count - fraud_count) * (true_positives - fraud_count / 2)).alias(
            "ordered_pairs"
        ),
    )
    legitimate_count = col("scored") - fraud_count
    has_both_classes = (fraud_count > 0) & (legitimate_count > 0)
    return totals_df.select(
        *group_cols,
        "scored",
        "frauds",
        when(has_both_classes, col("pr_area") / fraud_count).alias("auc_pr"),
        when(
            has_both_classes, col("ordered_pairs") / fraud_count / legitimate_count
        ).alias("auc_roc"),
    )
