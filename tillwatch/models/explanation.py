"""Global feature importance and per-alert feature contributions."""

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwatch import schemas
from tillwatch.functions.risk import to_score
from tillwatch.models.classifier import FraudModel
from tillwatch.plans.alerts import filter_alerted_transactions
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import create_local_dataframe


def feature_importance(model: FraudModel, labelled_df: DataFrame) -> DataFrame:
    """Rank features by normalized split gain and report each feature's mean per class."""
    is_fraud = col("is_fraud")
    ranked_features = sorted(model.importances(), key=lambda pair: (-pair[1], pair[0]))
    feature_structs = [
        struct(
            lit(name).alias("feature_name"),
            avg(when(is_fraud, col(name).cast("double"))).alias("mean_fraud"),
            avg(when(~is_fraud, col(name).cast("double"))).alias("mean_legitimate"),
            lit(importance).alias("importance"),
            lit(rank).alias("importance_rank"),
        )
        for rank, (name, importance) in enumerate(ranked_features, start=1)
    ]
    return labelled_df.agg(array(*feature_structs).alias("lines")).select(
        inline("lines")
    )


def explain_alerts(
    model: FraudModel, model_path: str, features_df: DataFrame
) -> DataFrame:
    """Return one row per alert and feature, with the feature's contribution relative to the model's baseline.

    Each split on a row's decision path changes the expected output, and that change is attributed to
    the split feature. ``log_odds_change`` sums a feature's contributions over all trees; the nine features
    add up exactly to the difference from the baseline. ``probability_change`` allocates the same difference
    on the probability scale. ``reason_rank`` 1 is the feature that increased the score most.

    ``model_path`` is the saved model's directory, from which the trees' internal nodes are read.
    """
    feature_names = model.feature_names
    baseline, leaf_contributions_df = _compute_leaf_contributions(
        features_df.sparkSession, model, model_path
    )
    scored_df = model.score(features_df).withColumn(
        "probability", to_score("probability")
    )
    alert_cols = [*schemas.FEATURE_KEYS.names, "probability", "risk_level"]
    alerts_df = materialize(
        filter_alerted_transactions(scored_df).select(*alert_cols, *feature_names)
    )

    leaves_df = model.trees.transform(
        model.assemble(alerts_df), {model.trees.leafCol: "leaves"}
    )
    leaf_indices = vector_to_array(col("leaves")).cast("array<int>")
    leaf_assignments_df = leaves_df.select(
        "txn_id", posexplode(leaf_indices).alias("tree", "leaf")
    )
    # Safe to broadcast: one row per leaf, bounded by the hyperparameters (at most 7,680 for 120 trees of depth 6).
    contributions_df = (
        leaf_assignments_df.join(broadcast(leaf_contributions_df), ["tree", "leaf"])
        .groupBy("txn_id")
        .agg(
            struct(*[F.sum(name).alias(name) for name in feature_names]).alias("credit")
        )
    )

    total_change = sum(col(f"credit.{name}") for name in feature_names)
    baseline_prob = _sigmoid(lit(baseline))
    scale = coalesce(
        try_divide(_sigmoid(baseline + total_change) - baseline_prob, total_change),
        lit(0.0),
    )
    reasons = [
        struct(
            lit(name).alias("feature_name"),
            col(name).alias("feature_value"),
            col(f"credit.{name}").alias("log_odds_change"),
        )
        for name in feature_names
    ]
    explanations_df = alerts_df.join(contributions_df, "txn_id").select(
        *alert_cols,
        baseline_prob.alias("baseline_probability"),
        scale.alias("scale"),
        inline(array(*reasons)),
    )
    rank_window = Window.partitionBy("txn_id").orderBy(
        desc("log_odds_change"), "feature_name"
    )
    return explanations_df.select(
        "*",
        (col("log_odds_change") * col("scale")).alias("probability_change"),
        row_number().over(rank_window).alias("reason_rank"),
    ).drop("scale")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _compute_leaf_contributions(
    spark: SparkSession, model: FraudModel, model_path: str
) -> tuple[float, DataFrame]:
    """Return the baseline log-odds and the feature contributions for each ``tree`` and ``leaf``."""
    feature_names = model.feature_names
    # MLlib's ensembles predict half the log-odds.
    weights = [2 * weight for weight in model.trees.treeWeights]
    trees: list[dict[int, Row]] = [{} for _ in weights]
    for tree_id, node in spark.read.parquet(
        f"{model_path}/stages/2_{model.trees.uid}/data"
    ).collect():
        trees[tree_id][node.id] = node
    rows = [
        (tree_id, leaf_id, *(weight * contributions).tolist())
        for tree_id, (nodes, weight) in enumerate(zip(trees, weights))
        for leaf_id, contributions in enumerate(
            _iter_subtree_contributions(nodes, nodes[0], np.zeros(len(feature_names)))
        )
    ]
    baseline = sum(
        weight * nodes[0].prediction for nodes, weight in zip(trees, weights)
    )
    leaf_schema = schemas.schema(
        tree=schemas.INT,
        leaf=schemas.INT,
        **dict.fromkeys(feature_names, schemas.DOUBLE),
    )
    return baseline, create_local_dataframe(spark, rows, leaf_schema)


def _iter_subtree_contributions(
    nodes: Mapping[int, Row], node: Row, contributions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the feature contributions of each leaf under ``node``, left to right to match MLlib's leaf indices."""
    if node.leftChild < 0:
        yield contributions
        return
    for child in (nodes[node.leftChild], nodes[node.rightChild]):
        child_contributions = contributions.copy()
        child_contributions[node.split.featureIndex] += (
            child.prediction - node.prediction
        )
        yield from _iter_subtree_contributions(nodes, child, child_contributions)
