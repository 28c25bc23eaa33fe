"""Helpers for running vectorised text processing in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Value = TypeVar("Value")
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20

# Assumed per-row overhead, so that slices of empty texts are also bounded.
ROW_BYTES = 64

# Spark's defaults are tuned for short rows. This caps an Arrow batch at just under two slices.
_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 15 * SLICE_BYTES // 8,
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Parquet and Arrow batch sizes for long rows, unless the session sets them explicitly.

    Each batch is held once on the executor heap, twice off-heap and once more in the Python worker.
    """
    unset_keys = [
        key for key in _SMALL_BATCH_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCH_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about ``max_bytes``. Individual values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, starting a new batch when ``key`` changes or the accumulated ``text`` reaches ``max_bytes``.

    The output batches depend only on row order, not on the input batch boundaries.
    """
    pending, pending_bytes, current_key = [], 0, None
    for batch in batches:
        start = 0
        for i, (row_key, length) in enumerate(
            zip(batch[key].to_pylist(), pc.binary_length(batch["text"]).to_pylist())
        ):
            if pending_bytes and (row_key != current_key or pending_bytes >= max_bytes):
                yield pa.concat_batches([*pending, batch[start:i]])
                pending, pending_bytes, start = [], 0, i
            current_key = row_key
            pending_bytes = pending_bytes + length + ROW_BYTES
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.concat_batches(pending)


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function over string or binary arrays as an Arrow UDF."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            yield from map(func, slice_by_bytes(values))

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from evaluating it once per use.
    return arrow_udf(apply, return_type).asNondeterministic()


def releasing_memory(task: BatchFunction) -> BatchFunction:
    """Wrap a task to release unused memory to the OS when it ends, since the Python worker outlives it and may idle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast a factory and return a getter for tasks that lazily builds its result once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "product" not in cache:
            cache["product"] = cloudpickle.loads(cache["recipe"])()
        return cache["product"]

    return get_or_create
