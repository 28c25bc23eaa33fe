"""Queries that build, merge and audit the bronze and silver layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.jobs import ingestion, silver
from tillwatch.plans import merchants, quality
from tillwatch.queries.common import (
    arrived_before,
    create_catalog_lakehouse,
    create_temp_lakehouse,
    read_topic_stream,
    load_transactions,
)
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.scratch import materialize, union_materialized, short_lived

# Arrival dates on which the second and third incremental loads start.
LOAD_START_DATES = (date(2026, 2, 16), date(2026, 2, 23))


def create_and_load_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three layers in the catalog, load bronze and silver, and return an inventory of the five tables."""
    inputs = InputTables(spark, data_dir)
    lakehouse = create_catalog_lakehouse(spark)
    silver.create_and_load(
        lakehouse, inputs.arrivals.read_checked(), inputs.merchants.read_checked()
    )
    return lakehouse.inventory()


@short_lived()
def keep_lakehouse_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the catalog tables' daily totals after each stage: initial load, ingestion, merge, initial load rerun."""
    inputs = InputTables(spark, data_dir)
    lakehouse = create_catalog_lakehouse(spark)
    arrivals = inputs.arrivals.read_checked()
    in_initial_load = arrived_before(LOAD_START_DATES[0])

    def run_initial_load() -> None:
        silver.create_and_load(
            lakehouse, arrivals.filter(in_initial_load), inputs.merchants.read_checked()
        )

    def ingest_topic() -> None:
        ingestion.ingest(read_topic_stream(spark, data_dir), lakehouse)

    def merge_incremental_load() -> None:
        silver.load_bronze(lakehouse, arrivals.filter(~in_initial_load))
        silver.merge_load(lakehouse, lakehouse.bronze_by_origin.read(), load_no=2)

    snapshots = []
    for stage_no, stage in enumerate(
        [run_initial_load, ingest_topic, merge_incremental_load, run_initial_load],
        start=1,
    ):
        stage()
        snapshots.append(
            materialize(
                silver.compute_daily_totals(spark).select(
                    lit(stage_no).alias("stage_no"), "*"
                ),
                lasting=True,
            )
        )
    return union_materialized(snapshots)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table: each transaction's first arrival with a valid amount."""
    lakehouse = create_temp_lakehouse(spark)
    silver.rebuild(lakehouse, InputTables(spark, data_dir).arrivals)
    return lakehouse.silver.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rows rejected from silver, with the reason: negative amount, duplicate or conflict."""
    lakehouse = create_temp_lakehouse(spark)
    silver.rebuild_quarantine(lakehouse, InputTables(spark, data_dir).arrivals)
    rejected = lakehouse.rejected_arrivals.read()
    return rejected.select(
        "record_id", "txn_id", "reason", "kept_record_id", "differing_fields"
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the arrivals into silver in three loads, and return the table with the load that inserted each row."""
    lakehouse = create_temp_lakehouse(spark)
    arrivals = InputTables(spark, data_dir).arrivals.read()
    row_load_no = 1 + sum(
        (~arrived_before(start_date)).cast("int") for start_date in LOAD_START_DATES
    )
    for load_no in range(1, len(LOAD_START_DATES) + 2):
        silver.merge_load(lakehouse, arrivals.filter(row_load_no == load_no), load_no)
    return lakehouse.silver_by_load.read()


def replay_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in one batch from all retained messages of either schema version, and return it."""
    lakehouse = create_temp_lakehouse(spark)
    silver.rebuild_from_topic(lakehouse, InputTables(spark, data_dir).messages.read())
    return lakehouse.silver.read()


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per day with invalid amounts, missing values, inconsistencies or merchant master mismatches."""
    inputs = InputTables(spark, data_dir)
    return quality.compute_daily_quality_metrics(
        inputs.arrivals.read(), inputs.merchants.read()
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events per day and channel that arrive behind the watermark and may be dropped by a stream."""
    return quality.audit_late_arrivals(InputTables(spark, data_dir).arrivals.read())


def merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a merchant dimension from the events, for use when no merchant master is available."""
    return merchants.build_dimension(InputTables(spark, data_dir).arrivals.read())


def merchant_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert merchants seen in transactions into the merchant master, and return it with each row's change type."""
    lakehouse = create_temp_lakehouse(spark)
    lakehouse.merchants.overwrite(InputTables(spark, data_dir).merchants.read())
    changes = silver.upsert_merchants(
        lakehouse, load_transactions(spark, data_dir)
    ).select("merchant_id", "change_kind")
    return (
        lakehouse.merchants.read()
        .join(changes, "merchant_id", "left")
        .fillna({"change_kind": "unchanged"})
    )
