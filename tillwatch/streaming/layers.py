"""Streams that populate the lakehouse: topic to bronze, bronze to silver, and the category dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tillwatch import schemas
from tillwatch.operators.keyed import deduplicate_within_batches, anti_join
from tillwatch.plans import dashboards, messages, silver
from tillwatch.plans.windows import with_watermark
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import BatchPartitionedTable, Table
from tillwatch.streaming.runner import build_foreach_batch_writer

DASHBOARD_SCHEMA = schemas.schema(
    dashboards.DAILY_CATEGORY_SCHEMA, last_batch_id=schemas.LONG
)


def build_bronze_writer(
    topic: DataFrame, bronze: Table, quarantine: Table, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that appends decoded events to bronze and quarantines malformed messages, exactly once.

    Only the first batch after a start or a failure can already be fully or partially written, so only
    that batch is deduplicated against existing rows. Spark's file sink would have to read the topic twice
    for two tables, and its metadata log would hide rows that a batch job loaded into bronze.
    """
    next_batch_id = None

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        nonlocal next_batch_id
        is_new_batch, next_batch_id = batch_id == next_batch_id, None

        def write_rows(table: Table, df: DataFrame, *key_cols: str) -> None:
            if is_new_batch:
                table.append(df)
            else:
                table.insert_new(
                    df,
                    ["arrived_at", *key_cols],
                    narrow_by=[*table.partition_by, *key_cols],
                )

        events = silver.with_event_date(messages.arrivals(decoded)).withColumn(
            "from_topic", lit(True)
        )
        run_in_parallel(
            bronze.spark,
            lambda: write_rows(bronze, events, "record_id", "from_topic"),
            lambda: write_rows(quarantine, messages.unreadable(decoded), "message_id"),
        )
        next_batch_id = batch_id + 1

    return build_foreach_batch_writer(messages.decode(topic), checkpoint, process_batch)


def build_silver_writer(
    arrivals: DataFrame,
    table: Table,
    quarantine: BatchPartitionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Build a writer that inserts each transaction's first valid arrival and quarantines negative amounts.

    A duplicate may arrive days later, so no watermark could safely evict its id. The silver table itself
    serves as the deduplication state, which also makes batch replays idempotent.
    """

    def quarantine_invalid(invalid_rows: DataFrame, batch_id: int) -> None:
        already_quarantined = quarantine.earlier_near(invalid_rows, batch_id)
        quarantine.put(
            anti_join(
                invalid_rows, already_quarantined, ["txn_id", *schemas.ARRIVAL_ORDER]
            ),
            batch_id,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            table.spark,
            lambda: table.insert_new(
                silver.deduplicate_arrivals(batch), ["txn_id"], basis=batch
            ),
            lambda: quarantine_invalid(batch.filter(~silver.is_valid()), batch_id),
        )

    return build_foreach_batch_writer(arrivals, checkpoint, process_batch)


def without_resends(arrivals: DataFrame) -> DataFrame:
    """Drop duplicates that arrive within ten minutes of an emitted row; older ids are evicted from state."""
    return with_watermark(
        deduplicate_within_batches(arrivals, "txn_id"), "arrived_at"
    ).dropDuplicatesWithinWatermark(["txn_id"])


def build_incremental_dashboard_writer(
    transactions: DataFrame, merchant_master: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that upserts daily totals per merchant category into a :data:`DASHBOARD_SCHEMA` table.

    Late data is always counted. Each row records the last batch applied to it, so a replayed batch is not counted
    twice. The stream must deliver each transaction exactly once; for a source table that may be rebuilt, use
    :func:`build_dashboard_refresh_writer`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.finish_upsert()
        batch_totals = dashboards.aggregate_daily_by_category(
            batch, merchant_master
        ).alias("added")
        join_condition = [
            col(f"added.{name}").eqNullSafe(col(f"stored.{name}"))
            for name in dashboards.CATEGORY_KEY
        ]
        pending = batch_totals.join(
            table.read_or_empty().alias("stored"), join_condition, "left"
        ).filter(coalesce("last_batch_id", lit(-1)) < batch_id)
        merged_cols = [
            (
                col(f"added.{name}")
                if name in dashboards.CATEGORY_KEY
                else (col(f"added.{name}") + zeroifnull(f"stored.{name}"))
                .cast(DASHBOARD_SCHEMA[name].dataType)
                .alias(name)
            )
            for name in batch_totals.columns
        ]
        batch_id_col = lit(batch_id).cast("long").alias("last_batch_id")
        table.upsert(
            pending.select(*merged_cols, batch_id_col), dashboards.CATEGORY_KEY
        )

    return build_foreach_batch_writer(transactions, checkpoint, process_batch)


def build_dashboard_refresh_writer(
    source: Table, merchant_master: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that keeps daily category totals in sync with a transactions table, even if it is rebuilt.

    New files are only used to detect which dates changed. Those dates are recomputed and their rows replaced.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_changed_date = col("event_date").isin(
            batch.agg(collect_set("event_date")).first()[0]
        )
        transactions = source.read()
        batch_id_col = lit(batch_id).cast("long")
        recomputed = dashboards.aggregate_daily_by_category(
            transactions.filter(is_changed_date), merchant_master
        ).withColumn("last_batch_id", batch_id_col)
        table.finish_upsert()
        unchanged = table.read_or_empty().filter(
            ~is_changed_date & col("event_date").isin(source.partition_values())
        )
        table.overwrite_staged(unchanged.unionByName(recomputed))

    return build_foreach_batch_writer(
        source.stream(ignoreMissingFiles=True).select("event_date"),
        checkpoint,
        process_batch,
    )
