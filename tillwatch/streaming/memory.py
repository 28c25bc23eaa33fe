"""Streaming state persisted between micro-batches.

Spark's state store assigns each key to one task and, for custom logic, to one Python call. Storing
the state as ordinary rows alongside the checkpoint lets a stream union them with its batch and
run the same skew-safe plans as the batch jobs, inside the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.sources.buckets import BUCKET_COLUMN, filter_matching_buckets
from tillwatch.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from tillwatch.sources.tables import Table, create_local_dataframe


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class BatchStateStore:
    """A state store that writes a compacted delta per batch and a full compacted snapshot every ``period`` batches.

    Batches rotate through a ring buffer of directories, and none writes to a directory it reads. A
    replayed batch therefore reads exactly the same state as its first attempt, and evicted rows are
    eventually overwritten. ``period`` must not change for the lifetime of a checkpoint. If ``key``
    is set, files are bucketed by it for lookups in :meth:`around`.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    condense: Callable[[DataFrame], DataFrame] = _identity
    period: int = 8
    key: str | None = None

    def recall(self, batch_id: int, lookup_rows: DataFrame | None = None) -> DataFrame:
        """Load the state written by earlier batches: the latest snapshot plus subsequent deltas.

        If ``lookup_rows`` is given, only the buckets for its keys are read.
        """
        snapshot_batch_id = max(batch_id - batch_id % self.period - 1, 0)
        slot_paths = [
            self._slot(prior_id).path for prior_id in range(snapshot_batch_id, batch_id)
        ]
        if not slot_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        state = self.spark.read.schema(
            schemas.schema(self.schema, **{BUCKET_COLUMN: schemas.INT})
        ).parquet(*slot_paths)
        return (
            state.drop(BUCKET_COLUMN)
            if lookup_rows is None
            else filter_matching_buckets(state, lookup_rows, self.key)
        )

    def around(
        self, batch: DataFrame, batch_id: int, materialize_state: bool = True
    ) -> DataFrame:
        """Union a batch's rows, flagged ``is_new``, with the state for their keys and possibly a few other keys.

        Only the buckets for those keys are scanned, and only once, however often the result is read. Callers that
        cache the result get the same guarantee without ``materialize_state``.
        """
        matching_state = prefilter_by_keys(
            self.recall(batch_id, batch).filter(isnotnull(self.key)), batch, [self.key]
        )
        if materialize_state:
            matching_state = materialize(
                matching_state, compression=HIGH_COMPRESSION_CODEC
            )
        prior_rows = matching_state.withColumn("is_new", lit(False))
        return batch.withColumn("is_new", lit(True)).unionByName(
            prior_rows, allowMissingColumns=True
        )

    def remember(
        self, batch_id: int, new_rows: DataFrame, is_compacted: bool = False
    ) -> None:
        """Add rows to the state for later batches. Set ``is_compacted`` if they are already compacted."""
        rows = self._conform(new_rows)
        if self._ends_period(batch_id):
            rows = self.recall(batch_id).unionByName(rows)
            is_compacted = False
        self._write(batch_id, rows if is_compacted else self.condense(rows))

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the entire state with the compacted ``rows``. Only valid for the last batch of a period."""
        if not self._ends_period(batch_id):
            raise ValueError(
                f"Batch {batch_id} does not end a period of {self.period}."
            )
        self._write(batch_id, self.condense(rows))

    def _ends_period(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.period == 0

    def _write(self, batch_id: int, rows: DataFrame) -> None:
        self._slot(batch_id).overwrite(self._conform(rows))

    def _slot(self, batch_id: int) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/slot-{batch_id % (self.period + 1)}",
            self.schema,
            lookup_key=self.key,
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )
