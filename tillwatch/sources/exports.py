"""Read and restore JSON Lines exports, and track their ingestion."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwatch import schemas
from tillwatch.sources.files import Location
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Table

_BYTE_ORDER_MARK = "\ufeff"
_LEDGER_SCHEMA = schemas.schema(
    source_file=schemas.STRING, content_hash=schemas.LONG, finished=schemas.BOOLEAN
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_text``, with its ``source_file``, per-file ``line_no`` and global ``sequence``.

    A line is identified by its relative file path, line number and ``line_hash``. Copying the directory therefore
    preserves line identity, while changed content produces new lines.

    Both numbers are 1-based, with files ordered by name, and are independent of Spark's input splits.
    To avoid sorting the lines, they are counted per split and the offsets are derived from a running
    total of those counts.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There are no exports at {path}.")
    split_keys = ["source_file", "split_start"]
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("counter"),
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("counter").alias("last_counter")
    )
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    global_window = Window.orderBy(*split_keys)
    offsets_df = splits_df.select(
        *split_keys,
        (F.sum("size").over(file_window) - col("last_counter")).alias("file_shift"),
        (F.sum("size").over(global_window) - col("last_counter")).alias("folder_shift"),
    )
    # Strip the base directory from the URI but always keep the file name, since the input may be a single file.
    relative_path = regexp_replace(
        "source_file", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{location.depth()}}}/", ""
    )
    # Materialize the offsets so that Spark knows their size and can broadcast them instead of shuffling the lines.
    return lines_df.join(
        materialize(offsets_df.withColumn("name", relative_path)), split_keys, "left"
    ).select(
        col("name").alias("source_file"),
        (col("counter") + col("file_shift")).alias("line_no"),
        xxhash64("line_text").alias("line_hash"),
        (col("counter") + col("folder_shift")).alias("sequence"),
        "line_text",
    )


def restore_exports(archive_df: DataFrame, path: str) -> None:
    """Write archived lines back to evenly sized files, with file names and lines ordered by ``line_id``."""
    # Replace embedded LF with CR, which is equivalent in JSON but is not the line separator.
    single_line = replace(col("line_text"), lit("\n"), lit("\r"))
    # Readers strip a BOM at the start of a file, so a first line that starts with one needs a second to preserve it.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    bom = when(
        is_first_line & col("line_text").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    archive_df.orderBy("line_id").select(concat(bom, single_line)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


class IngestionLedger:
    """Tracks ingested files by name and content hash, in a table inside the target directory."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self._table = Table(spark, f"{target_dir}/_ledger/files", _LEDGER_SCHEMA)

    @contextmanager
    def delivery(
        self, lines_df: DataFrame, rules: str
    ) -> Iterator[tuple[DataFrame, bool]]:
        """Yield the lines of files not yet fully ingested, and whether any may already be in the target.

        If the block succeeds, those files are marked finished and skipped by later runs with the same ``rules``.
        """
        content_hash = bit_xor(xxhash64(lit(rules), "line_no", "line_hash"))
        files_df = lines_df.groupBy("source_file").agg(
            content_hash.alias("content_hash")
        )
        may_overlap = self._table.exists()
        if may_overlap:
            ledger_df = self._table.read()
            files_df = materialize(
                files_df.join(
                    ledger_df.filter("finished"),
                    ["source_file", "content_hash"],
                    "left_anti",
                )
            )
            lines_df = lines_df.join(files_df, "source_file", "left_semi")
            may_overlap = not files_df.join(
                ledger_df, "source_file", "left_semi"
            ).isEmpty()
        else:
            files_df = materialize(files_df)
        self._table.append(files_df.withColumn("finished", lit(False)))
        yield lines_df, may_overlap
        self._table.append(files_df.withColumn("finished", lit(True)))
