"""Test running aggregates against a brute-force reference, with and without splitting hot keys."""

import random
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support.comparing import assert_same_rows, select_columns
from tests.support.rows import noon_plus, create_df
from tillwatch.functions.clock import to_micros
from tillwatch.operators.timeline import (
    MIN_SLICE_ROWS_CONF,
    Timeline,
    running_exclusive,
    older,
    overall,
    so_far,
    up_to_now,
)
from tillwatch.schemas import TIMESTAMP, LONG, STRING, schema

ROW_SCHEMA = schema(id=LONG, key=STRING, time=TIMESTAMP, value=LONG)
WINDOW_DURATION = timedelta(minutes=5)


def random_rows(minutes):
    rng = random.Random(minutes)
    return [
        {
            "id": row_id,
            "key": rng.choice(
                ["hot", "hot", "hot", None, None, "warm", f"lone-{row_id}"]
            ),
            "time": noon_plus(minutes=rng.randrange(minutes)),
            "value": rng.choice([None, *range(-3, 30)]),
        }
        for row_id in range(400)
    ]


def build_window_aggregates(timeline):
    value = col("value")
    return {
        "so_far": so_far(F.sum, value),
        "before": running_exclusive(F.max, value),
        "overall": overall(F.sum, value),
        "up_to_now": up_to_now(F.sum, value),
        "older": older(F.min, value),
        "expired": older(F.sum, value, WINDOW_DURATION),
        "previous": timeline.previous(),
    }


def brute_force_aggregates(row, partition_rows):
    def aggregate(predicate, agg_func=sum):
        values = [
            other["value"]
            for other in partition_rows
            if other["value"] is not None and predicate(other)
        ]
        return agg_func(values) if values else None

    def sort_key(other):
        return other["time"], other["id"]

    preceding_rows = [
        other for other in partition_rows if sort_key(other) < sort_key(row)
    ]
    return row | {
        "so_far": aggregate(lambda other: sort_key(other) <= sort_key(row)),
        "before": aggregate(lambda other: sort_key(other) < sort_key(row), max),
        "overall": aggregate(lambda other: True),
        "up_to_now": aggregate(lambda other: other["time"] <= row["time"]),
        "older": aggregate(lambda other: other["time"] < row["time"], min),
        "expired": aggregate(
            lambda other: other["time"] < row["time"] - WINDOW_DURATION
        ),
        "previous": max(preceding_rows, key=sort_key)["id"] if preceding_rows else None,
    }


@pytest.mark.parametrize(
    ("key", "minutes", "slice_rows"),
    [
        (["key"], 40, 10_000),
        (["key"], 40, 7),
        (["key"], 4000, 7),
        (["key"], 1, 7),
        ([], 12, 1),
    ],
    ids=["uncut", "span across slices", "span within a slice", "one instant", "no key"],
)
def test_window_aggregates_match_brute_force(
    spark, configure, key, minutes, slice_rows
):
    configure(MIN_SLICE_ROWS_CONF, slice_rows)
    rows = random_rows(minutes)
    timeline = Timeline(key, ["time", "id"])
    result_df = timeline.annotate(
        create_df(spark, rows, ROW_SCHEMA), **build_window_aggregates(timeline)
    )
    expected = [
        brute_force_aggregates(
            row, [other for other in rows if not key or other["key"] == row["key"]]
        )
        for row in rows
    ]
    assert_same_rows(result_df.withColumn("previous", col("previous.id")), expected)


@pytest.mark.parametrize("slice_rows", [10_000, 7], ids=["uncut", "cut"])
def test_on_arrival_aggregates_history_and_eligible_earlier_arrivals(
    spark, configure, slice_rows
):
    configure(MIN_SLICE_ROWS_CONF, slice_rows)
    rows = random_rows(40)
    timeline = Timeline(["key"], ["time", "id"])
    history_df = create_df(spark, rows[:100], ROW_SCHEMA)
    arrivals_df = create_df(spark, rows[100:], ROW_SCHEMA)
    result_df = timeline.on_arrival(
        history_df,
        arrivals_df,
        ["id"],
        col("id") % 10 > 0,
        **build_window_aggregates(timeline),
    )

    def get_visible_rows(row):
        earlier_rows = [
            other
            for other in rows[: row["id"]]
            if other["id"] < 100 or other["id"] % 10 > 0
        ]
        return [other for other in [*earlier_rows, row] if other["key"] == row["key"]]

    expected = select_columns(
        [brute_force_aggregates(row, get_visible_rows(row)) for row in rows[100:]],
        *result_df.columns,
    )
    assert_same_rows(result_df.withColumn("previous", col("previous.id")), expected)


@pytest.mark.parametrize(
    "burst",
    [timedelta(0), timedelta(hours=1), timedelta(days=1), timedelta(days=60)],
    ids=["an instant", "an hour", "a day", "60 days"],
)
def test_hot_key_does_not_skew_window_partitions(spark, configure, monkeypatch, burst):
    configure(MIN_SLICE_ROWS_CONF, 200)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    window_stages = []
    run_windows = Timeline._run_windows

    def spy_run_windows(*args):
        window_stages.append(run_windows(*args))
        return window_stages[-1]

    monkeypatch.setattr(Timeline, "_run_windows", spy_run_windows)
    step = f"if(id % 3 = 0, {to_micros(burst) // 60_000}, {to_micros(timedelta(days=60)) // 60_000})"
    columns = [
        "id",
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"timestamp_micros(id * {step}) AS time",
    ]
    skewed_df = spark.range(60_000).selectExpr(*columns)
    range_aggs = {
        f"older_{minutes}": older(F.sum, lit(1), timedelta(minutes=minutes))
        for minutes in (5, 60, 24 * 60)
    }
    Timeline(["key"], ["time", "id"]).annotate(
        skewed_df, number=so_far(F.sum, lit(1)), **range_aggs
    )

    # The window stage still includes the auxiliary rows added to each slice.
    partition_stats = (
        window_stages[0]
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
        .collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 20_000
    assert len(sizes) == 32 and max(sizes) < 3 * median(sizes)
