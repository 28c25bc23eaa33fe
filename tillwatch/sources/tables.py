"""Path-based tables with a declared schema and idempotent writes."""

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.sources.buckets import (
    BUCKET_COLUMN,
    bucketed_writer,
    filter_matching_buckets,
)
from tillwatch.sources.files import Location
from tillwatch.sources.scratch import HIGH_COMPRESSION_CODEC

# Config key for the number of bytes per core that each micro-batch reads from a table.
BATCH_BYTES_PER_CORE_CONF = "spark.tillwatch.batchBytesPerCore"
_DEFAULT_BATCH_BYTES_PER_CORE = 32 << 20


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, visible to the optimizer and needing no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, or :data:`HIGH_COMPRESSION_CODEC` if it is unset."""
    return spark.conf.get("spark.sql.parquet.compression.codec", HIGH_COMPRESSION_CODEC)


@dataclass(frozen=True)
class Table:
    """A table in any Spark file format: Parquet, ORC, or Delta if its connector is installed.

    If ``lookup_key`` is set, Parquet files are clustered for lookups on that column. ``after_write`` is called
    whenever the stored data changes. Disabling ``gather_partitions`` avoids a full shuffle on write, but each task
    then writes a file to every partition for which it has rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    lookup_key: str | None = None
    after_write: Callable[[], None] | None = None
    gather_partitions: bool = True

    def exists(self) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path).exists()

    def is_complete(self) -> bool:
        """Return whether a write has completed, based on the ``_SUCCESS`` marker."""
        return self._marker("_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the declared columns. Raises ``FileNotFoundError`` if the table is missing."""
        self._require()
        return self.spark.read.load(self.path, self.format, self._given_schema).select(
            *self.schema.names
        )

    def read_checked(self) -> DataFrame:
        """Validate the stored schema against the declared one, then :meth:`read` the table.

        Without this check, Spark would silently read missing columns as nulls.
        """
        self._require()
        actual_types = dict(self.spark.read.format(self.format).load(self.path).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"The table at {self.path} does not match its schema: {'; '.join(mismatches)}."
            )
        return self.read()

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing."""
        return (
            self.read()
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df`` on ``lookup_key``. Fewer keys allow more data skipping."""
        if not (self._is_bucketed and self.exists()):
            return self.read_or_empty()
        with_buckets = replace(
            self,
            schema=StructType(
                [*self.schema, StructField(BUCKET_COLUMN, IntegerType())]
            ),
        )
        return filter_matching_buckets(with_buckets.read(), keys_df, self.lookup_key)

    def partition(self, value: str) -> DataFrame:
        """Read one partition, dropping the table's only partition column. ``value`` must not need escaping."""
        (partition_col,) = self.partition_by
        if self.format == "delta":
            return (
                self.read_or_empty()
                .where(col(partition_col) == value)
                .drop(partition_col)
            )
        return self._subfolder(value).read_or_empty()

    def partition_values(self) -> list[str]:
        """List the values of the table's only partition column, as they appear in the directory names."""
        (partition_col,) = self.partition_by
        return [
            path.rpartition("=")[2]
            for path in Location(self.spark, f"{self.path}/{partition_col}=*").matches()
        ]

    def greatest(self, id_column: str) -> int:
        """Return the maximum value of ``id_column``, or 0 if the table is missing or empty."""
        return (self.exists() and self.read().agg(F.max(id_column)).first()[0]) or 0

    def stream(
        self, files_per_batch: int | None = None, **options: object
    ) -> DataFrame:
        """Stream the table's files oldest first, limiting micro-batches by file count if given, otherwise by bytes."""
        self._require()
        bytes_per_core = int(
            self.spark.conf.get(
                BATCH_BYTES_PER_CORE_CONF, str(_DEFAULT_BATCH_BYTES_PER_CORE)
            )
        )
        max_bytes = bytes_per_core * self.spark.sparkContext.defaultParallelism
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": max_bytes}
        )
        reader = self.spark.readStream.options(**rate_limit, **options)
        return reader.load(self.path, self.format, self._given_schema).select(
            *self.schema.names
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table, regardless of the session's partition overwrite mode."""
        self._save(
            self._writer(df).option("partitionOverwriteMode", "static"), "overwrite"
        )
        for staging_table in self._unfinished_upserts():
            staging_table._marker("_DONE").create_marker()

    def overwrite_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one :meth:`partition`, even if ``df`` is empty."""
        (partition_col,) = self.partition_by
        if self.format == "delta":
            writer = self._writer(df.withColumn(partition_col, lit(value)))
            self._save(
                writer.option("replaceWhere", f"{partition_col} = '{value}'"),
                "overwrite",
            )
        else:
            self._subfolder(value).overwrite(df)

    def overwrite_partitions_as_dealt(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without repartitioning, writing one file per task and partition."""
        writer = df.write.format(self.format).partitionBy(*self.partition_by)
        self._save(
            writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0),
            "overwrite",
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. Use :meth:`insert_new` if the write may be retried."""
        self._save(_with_unique_staging_dir(self._writer(df)), "append")

    def insert_new(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        narrow_by: Sequence[str] = (),
        keys_first: bool = False,
        basis: DataFrame | None = None,
    ) -> None:
        """Insert rows whose key is not in the table, leaving existing files untouched. Keys must be unique in ``df``.

        ``narrow_by`` lists non-null columns that are functionally dependent on the key. Their min/max ranges
        are used to prune partitions and row groups. With ``keys_first``, a key-only check runs beforehand,
        so that rerunning a load does not shuffle full rows. If given, ``basis`` replaces ``df`` for the
        lookup: it must contain every key in ``df`` and should be cheaper to compute.
        """
        basis = df if basis is None else basis
        if self.exists():
            range_filter = _min_max_predicate(basis, narrow_by)
            if not (stored_df := self.read().where(range_filter)).isEmpty():
                stored_df = (
                    self.read_near(basis).where(range_filter)
                    if self.lookup_key in key_cols
                    else stored_df
                )
                df = df.join(
                    prefilter_by_keys(stored_df.select(*key_cols), basis, key_cols),
                    list(key_cols),
                    "left_anti",
                )
                if keys_first and df.isEmpty():
                    df = df.limit(0)
        self.append(df)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Update the rows that match on ``key_cols`` and insert the rest. Key comparison is null-safe.

        Delta uses MERGE. Other formats cannot be updated in place, so the merged table is written to a staging
        directory and copied back; :meth:`finish_upsert` recovers an interrupted copy. This suits small tables
        that cannot be rebuilt. For large tables, see :meth:`upsert_partitions`.
        """
        if self.format == "delta":
            self._merge(df, key_cols)
            return
        self.finish_upsert()
        self.overwrite_staged(self._merged(self.read_or_empty(), df, key_cols))

    def overwrite_staged(self, df: DataFrame) -> None:
        """Overwrite the table via a staging copy, as in :meth:`upsert`, so that ``df`` can read from the table."""
        staging_table = replace(
            self, path=f"{self._staging_folder}/{uuid.uuid4().hex}", after_write=None
        )
        staging_table.overwrite(df)
        staging_table._marker("_READY").create_marker()
        self.overwrite(staging_table.read())
        staging_table._marker("_READY").remove()
        Location(self.spark, staging_table.path).remove()

    def upsert_partitions(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Like :meth:`upsert`, but read and rewrite only the partitions present in ``df``, once each.

        ``df`` must be materialized, the table must have a single partition column, and keys must never move between
        partitions. Spark swaps the partition directories after all of them are written.
        """
        if self.format == "delta":
            self._merge(df, key_cols)
            return
        (partition_col,) = self.partition_by
        if partitions := df.agg(collect_set(partition_col)).first()[0]:
            merged_df = self._merged(
                self.read_or_empty().where(col(partition_col).isin(partitions)),
                df,
                key_cols,
            )
            self._save(
                self._writer(merged_df).option("partitionOverwriteMode", "dynamic"),
                "overwrite",
            )

    def finish_upsert(self) -> None:
        """Recover an upsert that an earlier run staged but did not finish copying, unless it has been superseded."""
        for staging_table in self._unfinished_upserts():
            self.overwrite(staging_table.read())

    def sink(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return an append-mode stream writer with exactly-once semantics. Readers see only committed batches."""
        writer = (
            stream_df.select(*self.schema.names)
            .writeStream.format(self.format)
            .outputMode("append")
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer.options(path=self.path, checkpointLocation=checkpoint_dir)

    def _merged(
        self, stored_df: DataFrame, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        changes_df = df.select(*self.schema.names).alias("changes")
        join_condition = [
            col(f"stored.{name}").eqNullSafe(col(f"changes.{name}"))
            for name in key_cols
        ]
        return (
            stored_df.alias("stored")
            .join(changes_df, join_condition, "left_anti")
            .unionByName(changes_df)
        )

    def _merge(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        if not self.exists():
            self.append(df)
            return
        merge_condition = " AND ".join(
            f"stored.{name} <=> changes.{name}" for name in key_cols
        )
        self.spark.sql(
            f"MERGE INTO delta.`{Location(self.spark, self.path).qualified()}` stored USING {{changes}} changes "
            f"ON {merge_condition} WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            changes=df.select(*self.schema.names),
        )

    def _subfolder(self, value: str) -> "Table":
        (partition_col,) = self.partition_by
        data_schema = StructType(
            [field for field in self.schema if field.name != partition_col]
        )
        return replace(
            self,
            path=f"{self.path}/{partition_col}={value}",
            schema=data_schema,
            partition_by=(),
        )

    @property
    def _given_schema(self) -> StructType | None:
        """The read schema, or ``None`` for Delta, which stores its own and rejects a user-specified schema."""
        return None if self.format == "delta" else self.schema

    @property
    def _is_bucketed(self) -> bool:
        return self.lookup_key is not None and self.format == "parquet"

    @property
    def _staging_folder(self) -> str:
        return f"{self.path.rstrip('/')}.staging"

    def _unfinished_upserts(self) -> list["Table"]:
        ready_markers = Location(
            self.spark, f"{self._staging_folder}/*/_READY"
        ).matches()
        staging_tables = [
            replace(self, path=marker.removesuffix("/_READY"))
            for marker in ready_markers
        ]
        return [
            table for table in staging_tables if not table._marker("_DONE").exists()
        ]

    def _marker(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self._is_bucketed:
            writer = bucketed_writer(df, self.lookup_key, self.partition_by)
        elif self.partition_by and self.gather_partitions:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            writer = df.hint("rebalance", *self.partition_by).write
        else:
            writer = df.write
        # Some jobs write columns that are not in the catalog schema, which requires schema evolution in Delta.
        writer = writer.format(self.format).option(
            "mergeSchema", self.format == "delta"
        )
        if self.format == "parquet":
            writer = writer.option("compression", get_parquet_codec(self.spark))
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        writer.save(self.path, mode=mode)
        if self.after_write:
            self.after_write()


def _min_max_predicate(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that restricts each of ``columns`` to its min/max range in ``df``."""
    predicate = lit(True)
    if columns:
        # Collect via Arrow to keep time zones: naive local timestamps are ambiguous when daylight saving time ends.
        (bounds,) = (
            df.agg(*[array(F.min(name), F.max(name)).alias(name) for name in columns])
            .toArrow()
            .to_pylist()
        )
        for name, (min_value, max_value) in bounds.items():
            predicate &= col(name).between(min_value, max_value)
    return predicate


def _with_unique_staging_dir(writer: DataFrameWriter) -> DataFrameWriter:
    """Use a unique staging directory so that an append does not also commit task output left by a killed attempt."""
    return writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )


class BatchPartitionedTable(Table):
    """A table with one directory per micro-batch, which makes batch retries idempotent."""

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt."""
        self.batch(batch_id).overwrite(df)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been written completely."""
        return self.batch(batch_id).is_complete()

    def batch(self, batch_id: int) -> Table:
        """Return one batch's partition as a standalone table."""
        return Table(
            self.spark,
            f"{self.path}/batch_id={batch_id}",
            self.schema,
            (),
            self.format,
            self.lookup_key,
        )

    def read_with_batch_ids(self) -> DataFrame:
        """Read all rows with their ``batch_id``. The result is empty until the first batch is written."""
        return self._numbered.read_or_empty()

    def earlier_near(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the :meth:`read_near` candidates from earlier batches, with their ``batch_id``."""
        return self._numbered.read_near(keys_df).where(col("batch_id") < batch_id)

    @property
    def _numbered(self) -> Table:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return Table(self.spark, self.path, schema, (), self.format, self.lookup_key)
