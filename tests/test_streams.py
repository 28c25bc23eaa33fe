"""Streaming tests for late data, restarts and replayed micro-batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.comparing import (
    assert_same_rows,
    group_rows,
    select,
    query_shared_views,
    run_reference_query,
    collect_column,
)
from tests.support.plans import count_scanned_rows
from tests.support.rows import (
    Feed,
    make_arrival,
    noon_plus,
    split_into_chunks,
    create_df,
    delete_last_commit,
)
from tillwatch import schemas
from tillwatch.jobs import silver
from tillwatch.plans import windows
from tillwatch.sources.inputs import InputTables
from tillwatch.streaming import layers
from tillwatch.streaming.memory import BatchStateStore
from tillwatch.streaming.runner import build_foreach_batch_writer, run, started

BY_ARRIVAL = "FROM card_transactions ORDER BY arrived_at, record_id"
BY_EVENT_TIME = "FROM card_transactions ORDER BY event_time, record_id"
TEN_MINUTES = timedelta(minutes=10)


@pytest.fixture
def interrupted(spark, lakehouse, awkward_data, tmp_path):
    """Stream a query's rows to a job, simulating a crash and restart after the second batch."""

    def run_with_restart(job, sql, schema=schemas.ARRIVALS):
        feed = Feed(spark, tmp_path / "feed", schema)
        batches = split_into_chunks(query_shared_views(awkward_data, sql), 4)
        job(lakehouse, feed.add(*batches[:2]).stream())
        delete_last_commit(lakehouse.root)
        return job(lakehouse, feed.add(*batches[2:]).stream())

    return run_with_restart


def test_silver_and_quarantine_are_correct_after_restart(
    interrupted, lakehouse, awkward_data
):
    interrupted(silver.follow_bronze, BY_ARRIVAL)
    assert_same_rows(
        lakehouse.silver.read(),
        run_reference_query(awkward_data, "silver_transactions"),
    )
    assert_same_rows(
        lakehouse.negative_amounts.read(),
        select(awkward_data, "FROM card_transactions WHERE amount < 0"),
    )


def pending_ids_after_first_batch(lakehouse, stream_name):
    """Return the transaction IDs held in a stream's state after its first batch."""
    return collect_column(
        lakehouse.spark.read.parquet(f"{lakehouse.checkpoint(stream_name)}/*/slot-0"),
        "txn_id",
    )


def assert_resends_deduplicated(output_rows, input_rows):
    originals = {row["record_id"]: row for row in input_rows}
    by_transaction = group_rows(output_rows, "txn_id")
    assert set(by_transaction) == set(group_rows(input_rows, "txn_id"))
    assert all(
        row.items() <= originals[row["record_id"]].items() for row in output_rows
    )
    for txn_rows in by_transaction.values():
        times = sorted(row["arrived_at"] for row in txn_rows)
        assert all(
            later - earlier >= TEN_MINUTES for earlier, later in zip(times, times[1:])
        )


def run_to_completion(writer):
    """Run a stream until it terminates and return each batch's state operator metrics."""
    with started(writer) as (query,):
        query.awaitTermination()
        return [progress.stateOperators for progress in query.recentProgress]


@pytest.mark.parametrize(
    ("transform", "rows_for_one_event"),
    [(layers.without_resends, 1)],
)
def test_state_older_than_watermark_is_evicted(
    spark, tmp_path, configure, transform, rows_for_one_event
):
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    feed = Feed(spark, tmp_path / "feed").add(
        [make_arrival(hour, event_time=noon_plus(hours=hour)) for hour in range(50)]
    )
    writer = (
        transform(feed.stream())
        .writeStream.format("noop")
        .option("checkpointLocation", str(tmp_path / "state"))
    )
    assert (
        sum(operator.numRowsTotal for operator in run_to_completion(writer)[-1])
        == rows_for_one_event
    )


def test_stream_failure_stops_other_streams(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("the sink is gone")

    stream_df = Feed(spark, tmp_path / "feed").add([make_arrival(1)]).stream()
    healthy_writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "healthy")
    )
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        run(
            healthy_writer,
            build_foreach_batch_writer(
                stream_df, str(tmp_path / "failing"), fail_batch
            ),
            follow=True,
        )
    assert not spark.streams.active


@pytest.mark.parametrize("period", [1, 3])
def test_state_store_is_bounded_and_idempotent_on_batch_replay(spark, tmp_path, period):
    def compact_state(df):
        return df.agg(F.sum("id").alias("id"))

    state_store = BatchStateStore(
        spark, str(tmp_path), spark.range(0).schema, compact_state, period
    )
    for batch_id in [0, 0, 1, 2, 2, 3, 3, 4, 5, 5, 6, 7]:
        state_values = collect_column(state_store.recall(batch_id), "id", "id")
        assert sum(state_values) == 3 * batch_id and len(state_values) <= period
        state_store.remember(batch_id, spark.range(3))
    assert len(list(tmp_path.iterdir())) == period + 1


def test_small_batch_prunes_silver_and_state_scans(
    spark, lakehouse, medium_data, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    arrivals = InputTables(spark, medium_data).arrivals
    batch_df = create_df(spark, select(medium_data, f"{BY_ARRIVAL} LIMIT 2"))
    total_rows = arrivals.read().count()
    silver.rebuild(lakehouse, arrivals)
    state_store = BatchStateStore(
        spark, str(tmp_path / "state"), schemas.FEATURE_KEYS, key="customer_id"
    )
    state_store.remember(0, arrivals.read())
    for pruned_df in (
        lakehouse.silver.read_near(batch_df),
        state_store.recall(1, batch_df),
    ):
        assert count_scanned_rows(pruned_df) < total_rows / 2
        assert set(collect_column(batch_df, "txn_id")) <= set(
            collect_column(pruned_df, "txn_id")
        )
