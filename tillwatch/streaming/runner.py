"""Helpers for starting and supervising streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import state_partition_per_core
from tillwatch.sources.scratch import cached, short_lived

_POLL_INTERVAL_SECONDS = 0.5


@contextmanager
def started(
    *writers: DataStreamWriter, follow: bool = False
) -> Iterator[list[StreamingQuery]]:
    """Start queries and stop them on exit. They process the available data and, with ``follow``, wait for more."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(
                (writer if follow else writer.trigger(availableNow=True)).start()
            )
            stack.callback(queries[-1].stop)
        yield queries


def run(*writers: DataStreamWriter, follow: bool = False) -> None:
    """Run queries concurrently until all available data is processed or, with ``follow``, until any query terminates.

    If one fails, the others are stopped and its error is raised.
    """
    with started(*writers, follow=follow) as queries:
        _await_termination(queries, follow)


def run_stateful(
    spark: SparkSession, writer: DataStreamWriter, follow: bool = False
) -> None:
    """Like :func:`run`, for a query that uses Spark's state store. Session config is restored once the query starts."""
    with ExitStack() as stack:
        with state_partition_per_core(spark):
            queries = stack.enter_context(started(writer, follow=follow))
        _await_termination(queries, follow)


def _await_termination(queries: list[StreamingQuery], follow: bool) -> None:
    should_stop = any if follow else all
    while not should_stop(
        [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
    ):
        continue


def build_foreach_batch_writer(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent, as a restart may replay a micro-batch."""

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived(), cached(batch):
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_cached_batch).option(
        "checkpointLocation", checkpoint
    )
