"""Buffering for rows of one ordered stream until the other side of a stream-stream join catches up."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, unix_micros
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.tables import Table, create_local_dataframe

# Range of release times per part and time column (``clock``). An entry with a null part stores the column's watermark.
_MANIFEST_SCHEMA = schemas.schema(
    part=schemas.INT, clock=schemas.STRING, first=schemas.LONG, last=schemas.LONG
)
_NOT_STARTED = -(1 << 62)


@dataclass(frozen=True)
class PendingRowBuffer:
    """Writes each early row once and releases it in the batch where the watermark reaches its release time.

    A time column's watermark is the maximum timestamp seen in it. ``due`` maps each time column to a row's release
    time: the watermark, in microseconds, that the row waits for, or null. A row waits on at most one time column.

    No batch writes to a directory it reads, so the latest batch can be replayed. Once all of a part's rows have
    been released, a later part overwrites it.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    due: Mapping[str, Column]

    def advance(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, dict[str, int]]:
        """Buffer the early rows of ``df``. Return the rest plus any newly released rows, and the updated watermarks."""
        entries = (
            self._ledger(batch_id - 1).read_or_empty().collect() if batch_id else []
        )
        part_entries = [entry for entry in entries if entry.part is not None]
        previous_watermarks = dict.fromkeys(self.due, _NOT_STARTED)
        previous_watermarks |= {
            entry.clock: entry.last for entry in entries if entry.part is None
        }

        bounds_exprs = [
            struct(
                F.max(unix_micros(time_col)), F.min(release_time), F.max(release_time)
            )
            for time_col, release_time in self.due.items()
        ]
        free_part_id = min(
            set(range(len(part_entries) + 1)) - {entry.part for entry in part_entries}
        )
        watermarks, new_entries = {}, []
        for time_col, (max_time, min_release, max_release) in zip(
            self.due, df.agg(*bounds_exprs).first()
        ):
            watermarks[time_col] = (
                previous_watermarks[time_col]
                if max_time is None
                else max(previous_watermarks[time_col], max_time)
            )
            if max_release is not None and max_release > watermarks[time_col]:
                new_entries.append((free_part_id, time_col, min_release, max_release))
        if new_entries:
            self._part(free_part_id).overwrite(df.filter(self._is_early(watermarks)))
        pending_entries = [
            entry for entry in part_entries if entry.last > watermarks[entry.clock]
        ]
        watermark_entries = [
            (None, time_col, None, watermark)
            for time_col, watermark in watermarks.items()
        ]
        self._ledger(batch_id).overwrite(
            create_local_dataframe(
                self.spark,
                [*watermark_entries, *pending_entries, *new_entries],
                _MANIFEST_SCHEMA,
            ).coalesce(1)
        )

        if ready_paths := sorted(
            {
                self._part(entry.part).path
                for entry in part_entries
                if entry.first <= watermarks[entry.clock]
            }
        ):
            df = df.unionByName(
                self.spark.read.schema(self.schema)
                .parquet(*ready_paths)
                .filter(self._is_early(previous_watermarks))
            )
        return df.filter(~self._is_early(watermarks)), watermarks

    def _is_early(self, watermarks: Mapping[str, int]) -> Column:
        return coalesce(
            *[
                release_time > watermarks[time_col]
                for time_col, release_time in self.due.items()
            ],
            lit(False),
        )

    def _part(self, part_id: int) -> Table:
        return Table(self.spark, f"{self.folder}/rows-{part_id}", self.schema)

    def _ledger(self, batch_id: int) -> Table:
        return Table(
            self.spark, f"{self.folder}/ledger-{batch_id % 2}", _MANIFEST_SCHEMA
        )
