"""Evaluate fitted models on labelled data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.models.classifier import FraudModel
from tillwatch.operators.curves import compute_auc_metrics


@dataclass(frozen=True)
class ModelMetrics:
    """Ranking metrics for a model. AUC-PR is the primary metric, as AUC-ROC is optimistic when fraud is rare."""

    scored: int = 0
    frauds: int = 0
    auc_pr: float | None = None
    auc_roc: float | None = None

    def __str__(self) -> str:
        if self.auc_pr is None:
            return f"no AUC, as {self.frauds} of {self.scored} rows are frauds"
        auc_summary = f"AUC-PR {self.auc_pr:.4f} (main), AUC-ROC {self.auc_roc:.4f}"
        return f"{auc_summary} on {self.scored} rows with {self.frauds} frauds"


def evaluate_by_group(
    scored_df: DataFrame, group_col: str
) -> dict[object, ModelMetrics]:
    """Compute metrics per group. Results are collected to the driver, so the number of groups should be small."""
    return {
        group: ModelMetrics(*metrics)
        for group, *metrics in compute_auc_metrics(scored_df, [group_col]).collect()
    }


def evaluate_scores(scored_df: DataFrame) -> ModelMetrics:
    """Compute metrics over all scored rows."""
    return evaluate_by_group(
        scored_df.withColumn("everything", lit(True)), "everything"
    ).get(True, ModelMetrics())


def compare_models(
    models: Sequence[FraudModel], labelled_df: DataFrame
) -> list[ModelMetrics]:
    """Compute metrics for several models in a single scan of the same labelled data."""
    score_cols = [f"model_{index}" for index in range(len(models))]
    for name, model in zip(score_cols, models):
        labelled_df = model.score(labelled_df, name)
    metrics_by_model = evaluate_by_group(
        labelled_df.unpivot("is_fraud", score_cols, "model", "probability"), "model"
    )
    return [metrics_by_model.get(name, ModelMetrics()) for name in score_cols]
