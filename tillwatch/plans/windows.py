"""Per-customer spending metrics over sliding event-time windows, consistent across batch and streaming."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stddev_samp,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tillwatch import schemas
from tillwatch.functions.clock import to_micros
from tillwatch.functions.numbers import Moments, squared_cents
from tillwatch.session import get_shuffle_partitions

# Window length, slide interval, and how long a stream waits for late events.
WINDOW_DURATION = timedelta(minutes=5)
SLIDE_DURATION = timedelta(minutes=1)
WATERMARK_DELAY = timedelta(minutes=10)

# Config key for the target number of input rows per task in the batch window aggregation.
ROWS_PER_TASK_CONF = "spark.tillwatch.windowRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 100_000

# A customer's windows that start in the same time block are aggregated in the same task.
_BLOCK_DURATION = 60 * SLIDE_DURATION

WINDOW_METRICS_SCHEMA = schemas.schema(
    vel_customer_5m=schemas.LONG,
    sum_customer_5m=schemas.MONEY_TOTAL,
    mean_amount_5m=schemas.DOUBLE,
    std_amount_5m=schemas.DOUBLE,
)
CUSTOMER_WINDOWS_SCHEMA = schemas.schema(
    schemas.schema(
        customer_id=schemas.STRING,
        window_start=schemas.TIMESTAMP,
        window_end=schemas.TIMESTAMP,
    ),
    WINDOW_METRICS_SCHEMA,
)


def with_watermark(stream: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Apply a ten-minute watermark so the stream can evict older state."""
    return stream.withWatermark(time_col, _format_interval(WATERMARK_DELAY))


def sliding_window() -> Column:
    """Return the ``window`` column that assigns each row to its sliding windows."""
    return window(
        "event_time",
        _format_interval(WINDOW_DURATION),
        _format_interval(SLIDE_DURATION),
    )


def aggregate_window_metrics(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute amount metrics and any ``extra_aggs`` per customer and ``window``.

    The metrics are count, sum, mean and sample standard deviation.
    """
    count, total = F.count("*"), F.sum("amount")
    # Merging partial aggregates can introduce rounding error, giving a nonzero stddev when all amounts are equal.
    all_equal = (count > 1) & (F.min("amount") == F.max("amount"))
    return events.groupBy("customer_id", sliding_window()).agg(
        count.alias("vel_customer_5m"),
        total.alias("sum_customer_5m"),
        (total.cast("double") / count).alias("mean_amount_5m"),
        when(all_equal, 0.0).otherwise(stddev_samp("amount")).alias("std_amount_5m"),
        *extra_aggs,
    )


def customer_windows(events: DataFrame) -> DataFrame:
    """Return the metrics of :func:`aggregate_window_metrics` with the window bounds as top-level columns."""
    if not events.isStreaming:
        return _aggregate_batch_windows(events)
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return aggregate_window_metrics(events).select(
        "customer_id", *bounds, *WINDOW_METRICS_SCHEMA.names
    )


def _aggregate_batch_windows(events: DataFrame) -> DataFrame:
    """Compute the window metrics for a batch of any size while keeping task size bounded.

    Rows are pre-aggregated into one-minute panes and repartitioned, with the partition count scaled to the input size.
    Each pane is exploded into its five windows only after that shuffle.
    """
    spark = events.sparkSession
    event_micros = unix_micros("event_time")
    pane = col("pane")
    block = col("block")
    pane_aggs = {
        "events": F.count("*"),
        "amounts": F.count("amount"),
        "total": F.sum("amount"),
        "squares": F.sum(squared_cents()),
    }
    by_pane = events.filter(event_micros.isNotNull()).groupBy(
        "customer_id", _floor_to_interval(SLIDE_DURATION, event_micros).alias("pane")
    )
    panes = by_pane.agg(*[agg_expr.alias(name) for name, agg_expr in pane_aggs.items()])

    earliest_start = pane - to_micros(WINDOW_DURATION - SLIDE_DURATION)
    blocks = array_distinct(
        array(
            _floor_to_interval(_BLOCK_DURATION, earliest_start),
            _floor_to_interval(_BLOCK_DURATION, pane),
        )
    )
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(events.count() / rows_per_task)
    )
    repartitioned = panes.withColumn("block", explode(blocks)).repartition(
        num_partitions, "customer_id", "block"
    )

    first_start = greatest(earliest_start, block)
    last_start = least(pane, block + to_micros(_BLOCK_DURATION - SLIDE_DURATION))
    exploded = repartitioned.withColumn(
        "start",
        explode(sequence(first_start, last_start, lit(to_micros(SLIDE_DURATION)))),
    )
    window_totals = exploded.groupBy("customer_id", "block", "start").agg(
        *[F.sum(name).alias(name) for name in pane_aggs]
    )

    event_count = col("events")
    amount_count = col("amounts")
    total = col("total").cast(schemas.MONEY_TOTAL)
    stddev = Moments(
        amount_count, (total * 100).cast("decimal(22,0)"), col("squares")
    ).deviation
    return window_totals.select(
        "customer_id",
        timestamp_micros("start").alias("window_start"),
        timestamp_micros(col("start") + to_micros(WINDOW_DURATION)).alias("window_end"),
        event_count.alias("vel_customer_5m"),
        total.alias("sum_customer_5m"),
        (total.cast("double") / event_count).alias("mean_amount_5m"),
        when(amount_count > 1, stddev)
        .when((amount_count == 1) & (event_count > 1), 0.0)
        .alias("std_amount_5m"),
    )


def _floor_to_interval(interval: timedelta, time_micros: Column) -> Column:
    return time_micros - pmod(time_micros, lit(to_micros(interval)))


def _format_interval(interval: timedelta) -> str:
    return f"{interval.total_seconds():.0f} seconds"
