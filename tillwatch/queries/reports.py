"""Queries for business reports and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.jobs import gold, reporting, silver
from tillwatch.plans import alerts, dashboards, features
from tillwatch.plans.reports import report_over
from tillwatch.queries.common import (
    REPORT_DATE,
    create_temp_lakehouse,
    load_scored_transactions,
    load_transactions,
)
from tillwatch.session import run_in_parallel
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.tables import create_local_dataframe

# Maps each report to its (key column, primary metric column).
_HEADLINE_COLUMNS = {
    "fraud_rate_by_category": ("category_mcc", "fraud_rate_pct"),
    "top_fraud_merchants": ("merchant_id", "fraud_amount_total"),
    "hourly_fraud_distribution": ("hour_of_day", "fraudulent"),
    "customers_with_repeated_alerts": ("customer_id", "total_alerts"),
    "daily_recall_precision": ("event_date", "recall_pct"),
    "impossible_travel": ("txn_id", "geo_speed"),
}
_REPORT_SUMMARY_SCHEMA = schemas.schema(
    report_no=schemas.INT,
    row_no=schemas.INT,
    report_name=schemas.STRING,
    subject=schemas.STRING,
    figure=schemas.DOUBLE,
    report_rows=schemas.LONG,
)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per merchant category over the last 365 days, highest first."""
    return report_over(
        spark, "fraud_rate_by_category", REPORT_DATE, **_silver_views(spark, data_dir)
    )


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total fraud amount."""
    return report_over(
        spark, "top_fraud_merchants", REPORT_DATE, **_silver_views(spark, data_dir)
    )


def hourly_fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraudulent transactions by hour of day over the last 365 days."""
    transactions = load_transactions(spark, data_dir)
    return report_over(
        spark,
        "hourly_fraud_distribution",
        REPORT_DATE,
        silver_transactions=transactions,
    )


def customers_with_repeated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with three or more alerts in the last seven days, with their mean and maximum risk scores."""
    alerts_df = alerts.build_alerts_table(load_scored_transactions(spark, data_dir))
    return report_over(
        spark, "customers_with_repeated_alerts", REPORT_DATE, gold_alerts=alerts_df
    )


def daily_recall_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert recall and precision for the last 30 days, newest first."""
    indicators = alerts.compute_daily_indicators(
        load_scored_transactions(spark, data_dir), REPORT_DATE
    )
    return report_over(
        spark, "daily_recall_precision", REPORT_DATE, gold_model_indicators=indicators
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that imply a travel speed above 900 km/h from the customer's previous transaction."""
    travel_features = features.with_travel_features(load_transactions(spark, data_dir))
    return report_over(
        spark, "impossible_travel", REPORT_DATE, gold_features=travel_features
    )


def run_report_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold, run all six reports, and return the key and primary metric of each one's first 20 rows."""
    inputs = InputTables(spark, data_dir)
    lakehouse = create_temp_lakehouse(spark)
    run_in_parallel(
        spark,
        lambda: gold.build(lakehouse, inputs.arrivals, inputs.score_log, REPORT_DATE),
        lambda: silver.rebuild(lakehouse, inputs.arrivals),
        lambda: lakehouse.merchants.overwrite(inputs.merchants.read()),
    )
    summary_rows = []
    for report in reporting.run_reports(lakehouse, REPORT_DATE):
        for row_no, row in enumerate(report.preview, start=1):
            key, metric = [row[column] for column in _HEADLINE_COLUMNS[report.name]]
            headline_values = None if key is None else str(key), (
                None if metric is None else float(metric)
            )
            summary_rows.append(
                (report.number, row_no, report.name, *headline_values, report.rows)
            )
    return create_local_dataframe(spark, summary_rows, _REPORT_SUMMARY_SCHEMA)


def daily_channel_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume, customer counts and fraud losses per sales channel and across all channels."""
    return dashboards.aggregate_daily_by_channel(load_transactions(spark, data_dir))


def alert_precision_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly review workload and alert precision per risk tier."""
    return dashboards.aggregate_weekly_by_tier(
        load_scored_transactions(spark, data_dir)
    )


def fraud_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum detected, missed and unscored fraud amounts, and false positive amounts, by category and channel."""
    return dashboards.aggregate_fraud_losses(
        load_scored_transactions(spark, data_dir),
        InputTables(spark, data_dir).merchants.read(),
    )


def amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of legitimate and fraudulent amounts per category and channel, for setting limits."""
    return dashboards.amount_quantiles(load_transactions(spark, data_dir))


def _silver_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    merchant_master = InputTables(spark, data_dir).merchants.read()
    return {
        "silver_transactions": load_transactions(spark, data_dir),
        "silver_merchants": merchant_master,
    }
