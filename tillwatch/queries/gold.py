"""Gold-layer queries for features, alerts and model indicators."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.jobs import gold
from tillwatch.plans import alerts, customers, features, merchants, silver, windows
from tillwatch.queries.common import (
    REPORT_DATE,
    arrived_before,
    load_feature_sources,
    create_temp_lakehouse,
    load_scored_transactions,
    load_transactions,
)
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.scratch import short_lived


def build_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three gold tables in one run and return the run summary."""
    inputs = InputTables(spark, data_dir)
    lakehouse = create_temp_lakehouse(spark)
    gold.build(lakehouse, inputs.arrivals, inputs.score_log, REPORT_DATE)
    return gold.summary(lakehouse)


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nine risk features for every transaction."""
    lakehouse = create_temp_lakehouse(spark)
    gold.write_features(lakehouse, load_transactions(spark, data_dir))
    return lakehouse.features.read()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features for training, with no leakage from future data or the row's own label."""
    return features.point_in_time(load_feature_sources(spark, data_dir)).select(
        *schemas.FEATURES.names
    )


@short_lived()
def gold_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features as of the start of the report date, apply later arrivals, and return the upserted rows."""
    lakehouse = create_temp_lakehouse(spark)
    arrivals = InputTables(spark, data_dir).arrivals.read()
    gold.write_features(
        lakehouse,
        silver.deduplicate_arrivals_low_shuffle(
            arrivals.filter(arrived_before(REPORT_DATE))
        ),
    )
    return gold.refresh_features(
        lakehouse, arrivals.filter(~arrived_before(REPORT_DATE))
    )


def gold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one alert, with its risk tier, for each transaction that scored 0.55 or more."""
    lakehouse = create_temp_lakehouse(spark)
    gold.write_alerts(lakehouse, load_scored_transactions(spark, data_dir))
    return lakehouse.alerts.read()


def gold_model_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily true positive, false positive and false negative counts for the last 30 days."""
    lakehouse = create_temp_lakehouse(spark)
    gold.write_indicators(
        lakehouse, load_scored_transactions(spark, data_dir), REPORT_DATE
    )
    return lakehouse.indicators.read()


def customer_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming monitor's 5-minute customer metrics over the full history, including late events."""
    return windows.customer_windows(InputTables(spark, data_dir).arrivals.read())


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baseline customer profiles for scoring lookups: typical spend, device and last location."""
    return customers.build_profiles(load_transactions(spark, data_dir))


def merchant_rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's trailing 30-day fraud rate to detect rising risk."""
    return merchants.rolling_fraud_rate(load_transactions(spark, data_dir))


def repeat_offender_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction's customer had three or more prior alerts."""
    return alerts.flag_repeat_offenders(load_scored_transactions(spark, data_dir))
