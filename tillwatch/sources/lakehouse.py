"""Storage layout and catalog entries for the bronze, silver and gold layers under one root directory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.files import Location
from tillwatch.sources.tables import BatchPartitionedTable, Table

# Values of the origin column in gold alerts.
BATCH, LIVE = "batch", "live"

_DATE_PARTITION_COLUMNS = ("event_date",)


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the tables, models and checkpoints under ``root``. Nothing is created until it is written.

    Tables registered in the catalog are refreshed after every write.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"

    @property
    def bronze(self) -> Table:
        return self._table(
            "bronze/transactions", schemas.BRONZE, _DATE_PARTITION_COLUMNS
        )

    @property
    def bronze_by_origin(self) -> Table:
        """The bronze table with a flag for rows from the topic, since record and message IDs can collide."""
        return get_bronze_table(self.spark, self.bronze.path, self.format)

    @property
    def bronze_history(self) -> Table:
        """Events loaded directly from export files, with their source file and line number."""
        return self._table(
            "bronze/history", schemas.BRONZE_HISTORY, _DATE_PARTITION_COLUMNS
        )

    @property
    def silver(self) -> Table:
        return replace(
            self._table("silver/transactions", schemas.SILVER, _DATE_PARTITION_COLUMNS),
            lookup_key="txn_id",
        )

    @property
    def silver_by_load(self) -> Table:
        """The silver table with the load that inserted each row (null for rows from a full rebuild)."""
        return replace(self.silver, schema=schemas.SILVER_BY_LOAD)

    @property
    def merchants(self) -> Table:
        return self._table("silver/merchants", schemas.MERCHANTS)

    @property
    def features(self) -> Table:
        return self._table("gold/features", schemas.FEATURES)

    @property
    def features_with_sources(self) -> Table:
        """The features as stored: partitioned by week, with the source columns needed to recompute them."""
        weekly_table = self._table(
            "gold/features", schemas.FEATURES_WITH_SOURCES, ["event_week"]
        )
        return replace(weekly_table, gather_partitions=False)

    @property
    def alerts(self) -> Table:
        return self._table("gold/alerts", schemas.ALERTS)

    @property
    def alerts_by_origin(self) -> Table:
        """The alerts as stored: partitioned by origin (batch or live scoring)."""
        return self._table("gold/alerts", schemas.ALERTS_BY_ORIGIN, ["origin"])

    @property
    def indicators(self) -> Table:
        return self._table("gold/model_indicators", schemas.INDICATORS)

    @property
    def rejected_lines(self) -> Table:
        return self._table("quarantine/lines", schemas.REJECTED_LINES)

    @property
    def rejected_messages(self) -> Table:
        return self._table("quarantine/messages", schemas.REJECTED_MESSAGES, ["status"])

    @property
    def rejected_arrivals(self) -> Table:
        return self._table("quarantine/arrivals", schemas.REJECTED_ARRIVALS)

    @property
    def negative_amounts(self) -> BatchPartitionedTable:
        """Arrivals with negative amounts, quarantined by the silver stream."""
        return self.live_batches("negative_amounts", schemas.ARRIVALS)

    @property
    def model_folder(self) -> str:
        return f"{self.root}/models/fraud"

    @property
    def catalogued(self) -> dict[str, Table]:
        """The tables registered in the catalog, keyed by qualified name."""
        return {
            "bronze.transactions": self.bronze,
            "silver.transactions": self.silver,
            "silver.merchants": self.merchants,
            "gold.features": self.features,
            "gold.alerts": self.alerts,
        }

    def live_table(self, name: str, schema: StructType) -> Table:
        """Return an output table that a stream appends to or updates."""
        return self._table(f"live/{name}", schema)

    def live_batches(
        self, name: str, schema: StructType, lookup_key: str | None = None
    ) -> BatchPartitionedTable:
        """Return a streaming output table partitioned by micro-batch."""
        return BatchPartitionedTable(
            self.spark, f"{self.root}/live/{name}", schema, lookup_key=lookup_key
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def declare(self) -> None:
        """Create the three databases and five tables if they do not exist. Existing data is preserved."""
        for name, table in self.catalogued.items():
            layer = name.partition(".")[0]
            layer_location = Location(self.spark, f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {_quote_path(layer_location)}"
            )
            location = Location(self.spark, table.path)
            if (
                catalog_path := _describe_catalog_table(self.spark, name).get(
                    "Location"
                )
            ) not in (None, location.qualified()):
                raise ValueError(
                    f"The catalog already has {name} at {catalog_path}, outside {self.root}."
                )
            location.create_folder()
            self.spark.sql(_create_table_sql(name, table, location))
            _refresh_catalog_table(self.spark, name, table.path)

    def forget_entries_under(self, directory: str) -> None:
        """Drop any of the five catalog tables located under ``directory``. Data files are not deleted."""
        prefix = Location(self.spark, directory).qualified() + "/"
        for name in self.catalogued:
            if (
                _describe_catalog_table(self.spark, name)
                .get("Location", "")
                .startswith(prefix)
            ):
                self.spark.sql(f"DROP TABLE {name}")

    def inventory(self) -> DataFrame:
        """Return one row per catalog table with its column count, partition column and row count."""

        def summarize_table(name: str) -> DataFrame:
            layer, table_name = name.split(".")
            columns = self.spark.catalog.listColumns(name)
            partition_column = next(
                (column.name for column in columns if column.isPartition), None
            )
            return self.spark.table(name).agg(
                lit(layer).alias("layer"),
                lit(table_name).alias("table_name"),
                lit(len(columns)).alias("column_count"),
                lit(partition_column).cast("string").alias("partition_column"),
                count("*").alias("row_count"),
            )

        return reduce(DataFrame.unionByName, map(summarize_table, self.catalogued))

    def _table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        path = f"{self.root}/{name}"
        refresh = partial(
            _refresh_catalog_table, self.spark, name.replace("/", "."), path
        )
        return Table(
            self.spark, path, schema, partition_by, self.format, after_write=refresh
        )


def get_bronze_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return the bronze table at ``path``, including each row's origin."""
    refresh = partial(_refresh_catalog_table, spark, "bronze.transactions", path)
    return Table(
        spark,
        path,
        schemas.BRONZE_BY_ORIGIN,
        _DATE_PARTITION_COLUMNS,
        format,
        after_write=refresh,
    )


def _describe_catalog_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata with a fully qualified ``Location``, or an empty dict if it is missing."""
    if not spark.catalog.tableExists(name):
        return {}
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    return details | {"Location": Location(spark, details["Location"]).qualified()}


def _refresh_catalog_table(spark: SparkSession, name: str, path: str) -> None:
    """Sync a catalog table's partitions and refresh its file listing, if it is registered at ``path``."""
    details = _describe_catalog_table(spark, name)
    if details and details["Location"] == Location(spark, path).qualified():
        if details.get("Partition Provider") == "Catalog":
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)


def _create_table_sql(name: str, table: Table, location: Location) -> str:
    # A table without declared partitions may still store its files in subdirectories.
    options_clause = (
        "" if table.format == "delta" else "OPTIONS (recursiveFileLookup true)"
    )
    layout_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else options_clause
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) "
        f"USING {table.format} {layout_clause} LOCATION {_quote_path(location)}"
    )


def _quote_path(location: Location) -> str:
    """Quote and escape a path as a SQL string literal."""
    return "'" + location.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"
