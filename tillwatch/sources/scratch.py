"""Intermediate results on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Transactions consist mostly of hex IDs and hashes, which the default Snappy codec cannot compress.
HIGH_COMPRESSION_CODEC = "zstd"

_short_lived_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``, which MLlib then also uses for checkpoints.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's directory under the checkpoint directory. It is deleted on application exit."""
    app_dir = (
        f"{get_checkpoint_dir(spark)}/tillwatch-{spark.sparkContext.applicationId}"
    )
    Location(spark, app_dir).create_temporary_folder()
    return app_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application directory."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the enclosing :func:`short_lived` block, if any, exits."""
    path = new_scratch_path(spark, prefix)
    if (locations := _short_lived_locations.get()) is not None:
        locations.append(Location(spark, path))
    return path


def materialize(
    rows: DataFrame, lasting: bool = False, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. ``lasting`` exempts it from :func:`short_lived` cleanup.

    This truncates the lineage like a checkpoint, while preserving column pruning, predicate pushdown
    and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = (
        new_scratch_path(spark, "rows")
        if lasting
        else new_intermediate_path(spark, "rows")
    )
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union :func:`materialize` results that share a schema, using a single scan."""
    first_df = dfs[0]
    files = [file for df in dfs for file in df.inputFiles()]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*files)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the intermediate directories created in a block or decorated function when it exits.

    This keeps streams and long-running sessions from accumulating scratch data. DataFrames used
    after the block must not read from these directories.
    """
    locations: list[Location] = []
    token = _short_lived_locations.set(locations)
    try:
        yield
    finally:
        _short_lived_locations.reset(token)
        for location in locations:
            location.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
