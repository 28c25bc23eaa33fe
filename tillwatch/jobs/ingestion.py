"""Event ingestion: from export files to the topic or bronze, and from the topic to bronze."""

import logging
from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import DataStreamWriter

from tillwatch import schemas
from tillwatch.functions.event_json import parse_events
from tillwatch.operators.keyed import anti_join
from tillwatch.plans import messages, silver, windows
from tillwatch.session import run_in_parallel
from tillwatch.sources.exports import IngestionLedger, read_lines
from tillwatch.sources.lakehouse import Lakehouse
from tillwatch.sources.scratch import materialize, short_lived
from tillwatch.sources.tables import BatchPartitionedTable, Table
from tillwatch.sources.topics import Topic
from tillwatch.streaming import customer_windows, layers
from tillwatch.streaming.runner import run

log = logging.getLogger(__name__)

_LINE_ORIGIN_COLUMNS = schemas.LINE_PROVENANCE.names

# Maps event field names to the producer's JSON field names, where they differ.
FieldAliases = Mapping[str, str] | None

# Called with the valid events and a flag indicating that some may already have been delivered.
EventSink = Callable[[DataFrame, bool], None]


def publish_exports(
    exports_path: str, topic: Topic, rejected: Table, spellings: FieldAliases = None
) -> None:
    """Publish valid lines that are not yet in the topic, keyed by merchant, and quarantine invalid lines."""

    def publish(events_df: DataFrame, maybe_delivered: bool) -> None:
        new_events_df = (
            anti_join(events_df, topic.origins(), _LINE_ORIGIN_COLUMNS)
            if maybe_delivered
            else events_df
        )
        topic.publish(messages.with_message(new_events_df))

    _write_valid_lines(
        read_lines(topic.spark, exports_path),
        topic.open_ledger(),
        spellings,
        publish,
        rejected,
    )


def load_exports(
    exports_path: str, lakehouse: Lakehouse, spellings: FieldAliases = None
) -> None:
    """Append valid lines that are not yet loaded to the bronze history table, and quarantine invalid lines.

    Rows are stamped with the load time and numbered in line order, so the table can feed any job that reads bronze.
    """
    table = lakehouse.bronze_history

    def load(events_df: DataFrame, maybe_delivered: bool) -> None:
        arrival_columns = {
            "record_id": col("sequence") + table.greatest("record_id"),
            "arrived_at": current_timestamp(),
        }
        new_events_df = (
            anti_join(events_df, table.read(), _LINE_ORIGIN_COLUMNS)
            if maybe_delivered
            else events_df
        )
        table.append(silver.with_event_date(new_events_df.withColumns(arrival_columns)))

    lines = read_lines(table.spark, exports_path)
    ledger = IngestionLedger(table.spark, table.path)
    _write_valid_lines(lines, ledger, spellings, load, lakehouse.rejected_lines)


@short_lived()
def _write_valid_lines(
    lines: DataFrame,
    ledger: IngestionLedger | None,
    spellings: FieldAliases,
    deliver: EventSink,
    rejected: Table,
) -> None:
    """Send valid lines to the sink and quarantine the rest, skipping files that the ledger marks as complete."""

    def quarantine(invalid_df: DataFrame) -> None:
        rejected.insert_new(invalid_df, _LINE_ORIGIN_COLUMNS)
        for reason, count in sorted(invalid_df.groupBy("reason").count().collect()):
            log.warning(
                "%d lines are rejected as %s; see %s", count, reason, rejected.path
            )

    parse_rules = repr(sorted((spellings or {}).items()))
    is_rejected = col("reason").isNotNull()
    with (
        ledger.delivery(lines, parse_rules) if ledger else nullcontext((lines, True))
    ) as (pending_df, maybe_delivered):
        parsed_df = parse_events(pending_df, spellings)
        materialized_df = materialize(
            parsed_df.withColumn("line_text", when(is_rejected, col("line_text")))
        )
        valid_df = materialized_df.filter(~is_rejected)
        invalid_df = materialized_df.filter(is_rejected)
        run_in_parallel(
            rejected.spark,
            lambda: deliver(valid_df, maybe_delivered),
            lambda: quarantine(invalid_df),
        )


def ingest(topic_df: DataFrame, lakehouse: Lakehouse, follow: bool = False) -> None:
    """Stream messages into the lakehouse's bronze table, resuming from the last checkpoint."""
    run(_bronze_writer(topic_df, lakehouse), follow=follow)


def monitor(
    topic_df: DataFrame, lakehouse: Lakehouse, follow: bool = False, echo_rows: int = 0
) -> BatchPartitionedTable:
    """Stream messages into the live customer windows only, and return :func:`customer_windows_table`."""
    run(_monitor_writer(topic_df, lakehouse, echo_rows), follow=follow)
    return customer_windows_table(lakehouse)


def ingest_and_monitor(
    topic_df: DataFrame, lakehouse: Lakehouse, follow: bool = False, echo_rows: int = 0
) -> None:
    """Run the bronze and customer window streaming queries concurrently. If either fails, both stop."""
    run(
        _bronze_writer(topic_df, lakehouse),
        _monitor_writer(topic_df, lakehouse, echo_rows),
        follow=follow,
    )


def customer_windows_table(lakehouse: Lakehouse) -> BatchPartitionedTable:
    """Return the monitor's output table, which holds the customer windows updated by each micro-batch."""
    return lakehouse.live_batches("customer_windows", windows.CUSTOMER_WINDOWS_SCHEMA)


def _monitor_writer(
    topic_df: DataFrame, lakehouse: Lakehouse, echo_rows: int
) -> DataStreamWriter:
    events_df = messages.arrivals(messages.decode(topic_df))
    return customer_windows.monitor(
        events_df,
        customer_windows_table(lakehouse),
        lakehouse.checkpoint("monitor"),
        echo_rows,
    )


def _bronze_writer(topic_df: DataFrame, lakehouse: Lakehouse) -> DataStreamWriter:
    bronze = lakehouse.bronze_by_origin
    quarantine = lakehouse.rejected_messages
    return layers.build_bronze_writer(
        topic_df, bronze, quarantine, lakehouse.checkpoint("bronze")
    )
