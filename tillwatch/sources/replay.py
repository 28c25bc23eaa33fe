"""Replay stored rows as an ordered stream, so that streaming jobs can reprocess historical data."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, shiftleft, struct, to_json
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.files import Location
from tillwatch.sources.scratch import new_intermediate_path
from tillwatch.sources.tables import Table, get_parquet_codec

# Config keys for the minimum number of micro-batches per replay and the maximum number of rows per file.
# Each micro-batch reads one file per core.
REPLAY_BATCHES_CONF = "spark.tillwatch.replayBatches"
BATCH_ROWS_PER_CORE_CONF = "spark.tillwatch.batchRowsPerCore"
_DEFAULT_REPLAY_BATCHES = 3
_DEFAULT_BATCH_ROWS_PER_CORE = 100_000

# Directory, version header and compaction interval of Spark's file sink metadata log.
_MANIFEST_DIR = "_spark_metadata"
_MANIFEST_VERSION = "v1"
_MANIFEST_COMPACT_INTERVAL = 10


def replay_as_stream(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Replay ``df`` as a stream whose micro-batches cover consecutive ranges of ``order_by``.

    A larger input increases the number of batches, not their size.
    """
    spark = df.sparkSession
    replay_log = OrderedParquetLog(
        spark, new_intermediate_path(spark, "replay"), df.schema
    )
    replay_log.append(
        df,
        order_by,
        int(spark.conf.get(REPLAY_BATCHES_CONF, str(_DEFAULT_REPLAY_BATCHES))),
    )
    return replay_log.stream()


@dataclass(frozen=True)
class OrderedParquetLog:
    """A single-writer log of Parquet files that streams read in row order.

    Each append is range-partitioned, sorted and written in parallel. Its files and their positions are then
    committed to one manifest in Spark's file sink format. Readers use only the manifests, so appends are atomic
    and ordering does not depend on file system timestamps.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def create(self) -> None:
        """Initialize an empty log if it does not exist."""
        Location(self.spark, f"{self.path}/{_MANIFEST_DIR}").create_folder()

    def read(self) -> DataFrame:
        """Read the rows of all committed appends."""
        return self._table.read().drop("append_id")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log from the beginning. By default, each micro-batch reads one file per core."""
        return self._table.stream(
            files_per_batch or self.spark.sparkContext.defaultParallelism
        ).drop("append_id")

    def append(
        self, df: DataFrame, order_by: Sequence[str], batches: int | None = None
    ) -> None:
        """Append rows to the end of the log, in enough files for at least ``batches`` micro-batches."""
        self.create()
        append_dir = f"{self.path}/append_id=a{uuid.uuid4().hex}"
        partition_args = (
            [batches * self.spark.sparkContext.defaultParallelism] if batches else []
        )
        sorted_df = df.repartitionByRange(
            *partition_args, *order_by
        ).sortWithinPartitions(*self.partition_by, *order_by)
        rows_per_file = self.spark.conf.get(
            BATCH_ROWS_PER_CORE_CONF, str(_DEFAULT_BATCH_ROWS_PER_CORE)
        )
        writer = sorted_df.select(*self.schema.names).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(
            append_dir,
            partitionBy=list(self.partition_by) or None,
            compression=get_parquet_codec(self.spark),
        )
        self._publish(append_dir)

    def _publish(self, append_dir: str) -> None:
        index = len(
            Location(self.spark, f"{self.path}/{_MANIFEST_DIR}/[0-9]*").matches()
        )
        to_compact = (
            range(max(0, index - _MANIFEST_COMPACT_INTERVAL), index)
            if _is_compact_manifest(index)
            else ()
        )
        old_entries = [
            line
            for i in to_compact
            for line in self._manifest(i).read_text().split("\n")[1:]
        ]
        new_entries = self._entries(append_dir, index).toArrow().column(0).to_pylist()
        self._manifest(index).create_text(
            "\n".join([_MANIFEST_VERSION, *old_entries, *new_entries])
        )

    def _manifest(self, index: int) -> Location:
        return Location(
            self.spark,
            f"{self.path}/{_MANIFEST_DIR}/{index}{'.compact' if _is_compact_manifest(index) else ''}",
        )

    def _entries(self, append_dir: str, append_index: int) -> DataFrame:
        """Build a manifest entry per file. Streams sort by ``modificationTime``, so it encodes the file's position."""
        # A name such as part-00007-<job>-c002.snappy.parquet gives the range partition and the file number within it.
        part_no, file_no = (
            regexp_extract("path", r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", group)
            for group in (1, 2)
        )
        position = (
            (append_index << 40)
            + shiftleft(part_no.cast("long"), 20)
            + file_no.cast("long")
        )
        constant_fields = {
            "isDir": False,
            "blockReplication": 1,
            "blockSize": 128 << 20,
            "action": "add",
        }
        entry = struct(
            col("_metadata.file_path").alias("path"),
            col("length").alias("size"),
            position.alias("modificationTime"),
            *[lit(value).alias(name) for name, value in constant_fields.items()],
        )
        return self.spark.read.load(
            append_dir, "binaryFile", recursiveFileLookup=True
        ).select(to_json(entry))

    @property
    def _table(self) -> Table:
        return Table(
            self.spark, self.path, schemas.schema(self.schema, append_id=schemas.STRING)
        )


def _is_compact_manifest(index: int) -> bool:
    return (index + 1) % _MANIFEST_COMPACT_INTERVAL == 0
