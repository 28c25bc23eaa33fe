"""Jobs that create the lakehouse and maintain its silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tillwatch import schemas
from tillwatch.functions.numbers import amount_total
from tillwatch.plans import merchants, messages, silver
from tillwatch.session import run_in_parallel
from tillwatch.sources.lakehouse import Lakehouse
from tillwatch.sources.scratch import materialize, short_lived
from tillwatch.sources.tables import Table
from tillwatch.streaming import layers
from tillwatch.streaming.runner import run


@short_lived()
def create_and_load(
    lakehouse: Lakehouse, arrivals: DataFrame, master: DataFrame
) -> None:
    """Declare the layers and insert missing rows into bronze and silver. Existing rows are not updated or deleted."""
    lakehouse.declare()
    run_in_parallel(
        lakehouse.spark,
        lambda: load_bronze(lakehouse, arrivals),
        lambda: lakehouse.silver.insert_new(
            _to_silver(arrivals), ["txn_id"], keys_first=True
        ),
        lambda: lakehouse.merchants.insert_new(master, ["merchant_id"]),
    )


def load_bronze(lakehouse: Lakehouse, arrivals: DataFrame) -> None:
    """Insert records that are missing from bronze. A topic message with the same id counts as a separate row."""
    records_df = silver.with_event_date(arrivals).withColumn("from_topic", lit(False))
    key_columns = ["from_topic", *schemas.ARRIVAL_ORDER]
    lakehouse.bronze_by_origin.insert_new(
        records_df, key_columns, narrow_by=key_columns, keys_first=True
    )


@short_lived()
def rebuild(lakehouse: Lakehouse, arrivals: Table) -> None:
    """Overwrite the silver table with the deduplicated transactions from an arrivals table."""
    lakehouse.silver.overwrite(_to_silver(arrivals.read_checked()))


@short_lived()
def rebuild_quarantine(lakehouse: Lakehouse, arrivals: Table) -> None:
    """Overwrite the quarantine table with the arrivals rejected from silver."""
    lakehouse.rejected_arrivals.overwrite(
        silver.get_rejected_arrivals(arrivals.read_checked())
    )


def rebuild_from_topic(lakehouse: Lakehouse, topic_df: DataFrame) -> None:
    """Rebuild the silver table from a topic's retained messages, using the same rules as the streaming jobs."""
    lakehouse.silver.overwrite(
        silver.deduplicate_arrivals(messages.arrivals(messages.decode(topic_df)))
    )


@short_lived()
def merge_load(lakehouse: Lakehouse, arrivals: DataFrame, load_no: int) -> None:
    """Insert a load's transactions that are not yet in any date partition. Existing files are not rewritten."""
    load_df = _to_silver(arrivals).withColumn("load_no", lit(load_no))
    lakehouse.silver_by_load.insert_new(load_df, ["txn_id"])


def follow_bronze(
    lakehouse: Lakehouse, arrivals: DataFrame, follow: bool = False
) -> None:
    """Update silver incrementally from a stream of arrivals, resuming from the last checkpoint."""
    checkpoint = lakehouse.checkpoint("silver")
    run(
        layers.build_silver_writer(
            arrivals, lakehouse.silver, lakehouse.negative_amounts, checkpoint
        ),
        follow=follow,
    )


def upsert_merchants(lakehouse: Lakehouse, transactions_df: DataFrame) -> DataFrame:
    """Upsert merchant records derived from transactions, and return the changed rows with their ``change_kind``."""
    table = lakehouse.merchants
    table.finish_upsert()
    changes_df = materialize(
        merchants.compute_master_changes(table.read_or_empty(), transactions_df)
    )
    table.upsert(changes_df, ["merchant_id"])
    return changes_df


def compute_daily_totals(spark: SparkSession) -> DataFrame:
    """Return the row count, fraud count and total amount per date for bronze and silver, read via the catalog."""
    bronze_df, silver_df = (
        spark.table(f"{layer}.transactions").select(
            lit(layer).alias("layer"), "event_date", "is_fraud", "amount"
        )
        for layer in ("bronze", "silver")
    )
    by_date = bronze_df.unionByName(silver_df).groupBy("layer", "event_date")
    return by_date.agg(
        count("*").alias("row_count"),
        count_if("is_fraud").alias("frauds"),
        amount_total().alias("amount_total"),
    )


def _to_silver(arrivals: DataFrame) -> DataFrame:
    return silver.deduplicate_arrivals_low_shuffle(arrivals).select(
        *schemas.SILVER.names
    )
