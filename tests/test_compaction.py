"""Merging small files changes no row, whenever it is stopped."""

import pytest
from pyspark.sql.functions import lit

from tests.support.comparing import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    select,
    collect_column,
)
from tests.support.rows import make_arrival, noon_plus, create_df
from tests.support.wire import decode_valid_arrivals
from tillwatch.jobs import silver
from tillwatch.jobs.compaction import ChangedRows, compact, files_per_date
from tillwatch.queries.ingestion import compact_bronze_table
from tillwatch.sources.tables import Table


@pytest.fixture
def bronze(spark, lakehouse):
    """Yesterday has one file, and today three."""
    for number, time in enumerate(
        [noon_plus(days=-1), noon_plus(), noon_plus(), noon_plus()]
    ):
        silver.load_bronze(
            lakehouse, create_df(spark, [make_arrival(number, event_time=time)])
        )
    return lakehouse.bronze_by_origin


def test_a_stream_resumes_after_compaction_and_every_date_ends_with_one_file(
    spark, awkward_data
):
    events = decode_valid_arrivals(select(awkward_data, "FROM topic_messages"))
    days = group_rows(
        [event | {"day": event["event_time"].date()} for event in events], "day"
    )
    expected = [
        {"event_date": day, "row_count": len(rows), "messages": len(rows)}
        | {"amount_total": sum(row["amount"] for row in rows)}
        for day, rows in days.items()
    ]
    described = collect_rows(compact_bronze_table(spark, awkward_data))
    assert_same_rows(select_columns(described, *expected[0]), expected)
    assert (
        set(group_rows(described, "files_after")) == {1}
        and max(group_rows(described, "files_before")) > 1
    )


def test_only_dates_with_small_files_are_rewritten(bronze):
    rows = collect_rows(bronze.read())
    files = set(bronze.read().inputFiles())
    compact(bronze, target_bytes=1_000)
    assert set(bronze.read().inputFiles()) == files
    compact(bronze)
    assert collect_column(files_per_date(bronze), "files", "event_date") == [1, 1]
    assert len(files & set(bronze.read().inputFiles())) == 1
    assert_same_rows(bronze.read(), rows)


def test_a_stream_that_follows_bronze_stores_nothing_twice(spark, lakehouse, bronze):
    silver.load_bronze(lakehouse, create_df(spark, [make_arrival(4, amount=-1)]))
    for _ in range(2):
        silver.follow_bronze(lakehouse, bronze.stream())
        assert (
            lakehouse.silver.read().count(),
            lakehouse.negative_amounts.read().count(),
        ) == (4, 1)
        compact(bronze)


def test_a_faulty_copy_replaces_nothing(bronze, monkeypatch):
    files = set(bronze.read().inputFiles())
    write = Table.overwrite_partitions_as_dealt
    monkeypatch.setattr(
        Table,
        write.__name__,
        lambda table, rows: write(table, rows.withColumn("mcc", lit(0))),
    )
    with pytest.raises(ChangedRows):
        compact(bronze)
    assert set(bronze.read().inputFiles()) == files


def test_a_run_that_dies_midway_is_made_good_once_and_later_rows_stay(
    spark, lakehouse, bronze, monkeypatch
):
    write = Table.overwrite_partitions_as_dealt

    def die_halfway(table, rows):
        write(
            table, rows if table.path != bronze.path else rows.filter("record_id = 1")
        )
        if table.path == bronze.path:
            raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, write.__name__, die_halfway)
        compact(bronze)
    silver.load_bronze(lakehouse, create_df(spark, [make_arrival(4)]))
    for _ in range(2):
        compact(bronze)
        assert collect_column(bronze.read(), "record_id", "record_id") == [
            0,
            1,
            2,
            3,
            4,
        ]
