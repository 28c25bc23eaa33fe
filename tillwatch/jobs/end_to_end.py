"""End-to-end pipeline: exports, topic, bronze, silver, features, model and reports."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillwatch.functions.geo import MAX_PLAUSIBLE_KMH
from tillwatch.functions.numbers import amount_total
from tillwatch.jobs import gold, ingestion, reporting, training
from tillwatch.models.classifier import (
    STANDARD,
    MissingClass,
    Recipe,
    labelled_features,
)
from tillwatch.plans import merchants, silver
from tillwatch.session import run_in_parallel
from tillwatch.sources.lakehouse import Lakehouse
from tillwatch.sources.scratch import materialize, short_lived
from tillwatch.sources.topics import Topic

log = logging.getLogger(__name__)


@short_lived()
def run_all(
    exports: str,
    topic: Topic,
    lakehouse: Lakehouse,
    report_date: date,
    recipe: Recipe = STANDARD,
    spellings: ingestion.FieldAliases = None,
) -> list[reporting.Outcome]:
    """Run every stage and return the report outcomes. Reports that need alerts are skipped if gold has none.

    Safe to rerun: publishing and ingestion resume where they stopped, and the downstream
    stages overwrite their output.
    """
    ingestion.publish_exports(exports, topic, lakehouse.rejected_lines, spellings)
    ingestion.ingest(topic.stream(), lakehouse)
    transactions_df = materialize(
        silver.deduplicate_arrivals(lakehouse.bronze.read_or_empty())
    )
    run_in_parallel(
        lakehouse.spark,
        lambda: lakehouse.silver.overwrite(transactions_df),
        lambda: lakehouse.merchants.overwrite(
            merchants.get_latest_merchant_records(transactions_df)
        ),
        lambda: gold.write_features(lakehouse, transactions_df),
    )
    try:
        training.train(
            labelled_features(transactions_df), lakehouse.model_folder, recipe
        )
    except MissingClass as error:
        log.warning("No model was trained, and no report needs one. %s", error)
    return reporting.run_reports(lakehouse, report_date)


def reconcile(lakehouse: Lakehouse) -> DataFrame:
    """Return each layer's row count and a few sanity-check totals per event date."""
    layers = {
        "bronze": lakehouse.bronze.read_or_empty().select("event_date"),
        "silver": lakehouse.silver.read().select("event_date", "amount", "is_fraud"),
        "feature": silver.with_event_date(lakehouse.features.read()).select(
            "event_date", "geo_speed"
        ),
    }
    tagged_dfs = [df.withColumn("layer", lit(layer)) for layer, df in layers.items()]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .groupBy("event_date")
        .agg(
            *[
                count_if(col("layer") == layer).alias(f"{layer}_rows")
                for layer in layers
            ],
            amount_total().alias("silver_amount"),
            count_if("is_fraud").alias("fraud_transactions"),
            count_if(col("geo_speed") > MAX_PLAUSIBLE_KMH).alias(
                "impossible_travel_rows"
            ),
        )
    )
