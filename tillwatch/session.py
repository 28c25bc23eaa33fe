"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A checkpoint fixes its state partition count, so never cap it below this, even when starting on few cores.
_MIN_STATE_PARTITIONS = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a call site for every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state may outgrow the heap. With changelog checkpointing, each micro-batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings required at session startup for each table format that is not built into Spark.
FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    table_format: str = "parquet",
) -> SparkSession:
    """Get or create a session with the recommended settings and those required by the table format.

    Query results do not depend on these settings. Local sessions default to one shuffle partition per core.
    """
    merged_settings = {
        **SETTINGS,
        **FORMAT_SETTINGS.get(table_format, {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("tillwatch").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Cap state partitions at one per core for streams first started in this context.

    The cap is never lower than ``_MIN_STATE_PARTITIONS``.

    Each task of a stateful operator reports state store metrics for all partitions, so driver traffic per micro-batch
    grows quadratically with the partition count. Micro-batch size depends on the core count, not the history size.
    """
    previous_setting = spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF, min(get_shuffle_partitions(spark), max_partitions)
    )
    try:
        yield
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_CONF, previous_setting)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
