"""Ingestion queries for export files and the raw topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillwatch import schemas
from tillwatch.functions.event_json import parse_events
from tillwatch.functions.numbers import amount_total
from tillwatch.jobs import compaction, end_to_end, ingestion
from tillwatch.plans import messages, quality
from tillwatch.queries.common import (
    REPORT_DATE,
    arrived_before,
    create_temp_lakehouse,
    read_topic_stream,
)
from tillwatch.sources.exports import restore_exports
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.replay import OrderedParquetLog
from tillwatch.sources.scratch import (
    new_intermediate_path,
    materialize,
    new_scratch_path,
    short_lived,
)
from tillwatch.sources.topics import FolderTopic

# Arrival date at which the bronze stream stops for compaction, and the number of micro-batches before and after it.
MAINTENANCE_DATE = date(2026, 2, 16)
_BATCHES_BETWEEN_COMPACTIONS = 3


@short_lived()
def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid history lines to a six-partition topic and return the topic's messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    ingestion.publish_exports(
        _create_export_files(spark, data_dir),
        topic,
        create_temp_lakehouse(spark).rejected_lines,
    )
    return messages.decode(topic.read()).select(
        "txn_id",
        F.hex("message_key").alias("key_hex"),
        F.hex("message_value").alias("value_hex"),
    )


@short_lived()
def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid history lines into a typed table partitioned by date, and return its events."""
    lakehouse = create_temp_lakehouse(spark)
    ingestion.load_exports(_create_export_files(spark, data_dir), lakehouse)
    return lakehouse.bronze_history.read().select(*schemas.EVENT.names, "event_date")


def rejected_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid history lines with the failed rule and field, so that producers can fix them."""
    parsed_lines = parse_events(InputTables(spark, data_dir).archived_lines.read())
    return parsed_lines.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "reason", "field_name"
    )


@short_lived()
def ingest_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze, quarantining undecodable messages, and return the bronze table."""
    lakehouse = create_temp_lakehouse(spark)
    ingestion.ingest(read_topic_stream(spark, data_dir), lakehouse)
    bronze = lakehouse.bronze.read_or_empty()
    return bronze.select(
        col("record_id").alias("message_id"), *schemas.EVENT.names, "event_date"
    )


@short_lived()
def compact_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze in two runs, compact after each, and return row and file statistics per date."""
    lakehouse = create_temp_lakehouse(spark)
    retained_messages = InputTables(spark, data_dir).messages.read()
    topic = OrderedParquetLog(
        spark, new_intermediate_path(spark, "topic"), schemas.MESSAGES
    )
    bronze = lakehouse.bronze_by_origin
    for arrival_filter in (
        arrived_before(MAINTENANCE_DATE),
        ~arrived_before(MAINTENANCE_DATE),
    ):
        topic.append(
            retained_messages.filter(arrival_filter),
            schemas.MESSAGE_ORDER,
            _BATCHES_BETWEEN_COMPACTIONS,
        )
        ingestion.ingest(topic.stream(), lakehouse)
        files_before = materialize(compaction.files_per_date(bronze), lasting=True)
        compaction.compact(bronze)
    totals = (
        bronze.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("messages"),
            amount_total().alias("amount_total"),
        )
    )
    files_after = compaction.files_per_date(bronze).toDF(
        "event_date", "files_after", "bytes_after"
    )
    return totals.join(
        files_before.selectExpr("event_date", "files AS files_before"), "event_date"
    ).join(files_after, "event_date")


def topic_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, schema versions, corrupt messages and key mismatches per topic partition."""
    return quality.audit_envelopes(InputTables(spark, data_dir).messages.read())


@short_lived()
def history_to_reports_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from history lines to reports, and reconcile the layers by date."""
    lakehouse = create_temp_lakehouse(spark)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    end_to_end.run_all(
        _create_export_files(spark, data_dir), topic, lakehouse, REPORT_DATE
    )
    return end_to_end.reconcile(lakehouse)


def _create_export_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines as JSON Lines files and return their directory."""
    export_dir = new_intermediate_path(spark, "exports")
    restore_exports(InputTables(spark, data_dir).archived_lines.read(), export_dir)
    return export_dir
