"""Shared helpers for the predefined queries: the report date, input loaders and temporary lakehouses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import schemas
from tillwatch.functions.clock import utc_day_start
from tillwatch.plans import alerts, features, silver
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.lakehouse import Lakehouse
from tillwatch.sources.replay import replay_as_stream
from tillwatch.sources.scratch import get_application_dir, new_scratch_path

REPORT_DATE = date(2026, 3, 1)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated transactions from ``data_dir``."""
    return silver.deduplicate_arrivals(InputTables(spark, data_dir).arrivals.read())


def load_transactions_low_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated transactions for steps that do not benefit from partitioning by ``txn_id``."""
    return silver.deduplicate_arrivals_low_shuffle(
        InputTables(spark, data_dir).arrivals.read()
    )


def load_feature_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions and materialize the source data for their features."""
    return features.materialize_sources(load_transactions(spark, data_dir))


def load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions joined with their scores from the score log."""
    return alerts.with_logged_scores(
        load_transactions(spark, data_dir),
        InputTables(spark, data_dir).score_log.read(),
    )


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages as a stream in arrival order, starting from the earliest."""
    return replay_as_stream(
        InputTables(spark, data_dir).messages.read(), schemas.MESSAGE_ORDER
    )


def arrived_before(cutoff_date: date) -> Column:
    """Return a predicate for records or messages that arrived before the given UTC date."""
    return col("arrived_at") < utc_day_start(cutoff_date)


def create_temp_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse scoped to the lifetime of the Spark application."""
    return Lakehouse(spark, new_scratch_path(spark, "lakehouse"))


def create_catalog_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse and drop earlier queries' catalog entries so it can reuse their names.

    Entries that belong to any other lakehouse are left intact.
    """
    lakehouse = create_temp_lakehouse(spark)
    lakehouse.forget_entries_under(get_application_dir(spark))
    return lakehouse
