"""Compaction of the small files that streaming writes leave in date-partitioned, non-Delta tables."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillwatch.sources.files import Location
from tillwatch.sources.tables import Table

TARGET_BYTES = 128 << 20


class ChangedRows(RuntimeError):
    """Raised when the rows of a compacted partition do not match the source table."""


def files_per_date(table: Table) -> DataFrame:
    """Return ``(event_date, files, bytes)`` for the table's current data files."""
    files_df = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    event_date = regexp_extract("path", "/event_date=([^/]+)/[^/]+$", 1).cast("date")
    return files_df.groupBy(event_date.alias("event_date")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite each date partition that has at least twice its target file count, leaving the rows unchanged.

    Concurrent writes to the table are not allowed. The new files are staged next to the table and validated against
    the originals before any partition is overwritten. If the overwrite is interrupted, the next run restores the
    missing rows from the staged copy, even if a stream has appended other rows since.
    """
    if table.format == "delta":
        raise ValueError("Delta tables are compacted by their own OPTIMIZE command.")
    _recover_compaction(table)
    target_file_count = greatest(floor(col("bytes") / target_bytes), lit(1))
    fragmented_df = (
        files_per_date(table)
        .filter(col("files") >= 2 * target_file_count)
        .select("event_date", target_file_count)
    )
    target_counts = dict(sorted(fragmented_df.collect()))
    if not target_counts:
        return

    def repartition_for_write(df: DataFrame) -> DataFrame:
        num_files = map_from_arrays(
            lit(list(target_counts)), lit(list(target_counts.values()))
        )[col("event_date")]
        return df.repartition("event_date", pmod(F.hash(*df.columns), num_files))

    def read_source_partitions() -> DataFrame:
        return table.read().filter(col("event_date").isin(list(target_counts)))

    staging = _staging_table(table, uuid.uuid4().hex)
    staging.overwrite_partitions_as_dealt(
        repartition_for_write(read_source_partitions())
    )
    if _partition_checksums(staging.read()) != _partition_checksums(
        read_source_partitions()
    ):
        raise ChangedRows(
            f"The rows of {table.path} changed during compaction; the table is left as it is."
        )
    _marker(staging, "_READY").create_marker()
    table.overwrite_partitions_as_dealt(repartition_for_write(staging.read()))
    _marker(staging, "_READY").remove()
    Location(table.spark, staging.path).remove()


def _recover_compaction(table: Table) -> None:
    for marker_path in _marker(_staging_table(table, "*"), "_READY").matches():
        staging = _staging_table(table, marker_path.split("/")[-2])
        if not _marker(staging, "_DONE").exists():
            table.append(staging.read().exceptAll(table.read_or_empty()))
            _marker(staging, "_DONE").create_marker()


def _partition_checksums(df: DataFrame) -> list[tuple]:
    """Return the row count and an order-independent checksum for each date partition."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    return sorted(df.groupBy("event_date").agg(count("*"), checksum).collect())


def _staging_table(table: Table, run_id: str) -> Table:
    return replace(
        table, path=f"{table.path.rstrip('/')}.compacting/{run_id}", after_write=None
    )


def _marker(staging: Table, name: str) -> Location:
    return Location(staging.spark, f"{staging.path}/{name}")
