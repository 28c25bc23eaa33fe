"""Running aggregates over each key's ordered rows, without sending a hot key to a single task.

A plain window sorts all of a key's rows in one task. A :class:`Timeline` first checks a small
sample for skew. If no key exceeds the target shuffle partition size, it uses plain windows.
Otherwise it range-partitions the hot keys into evenly sized slices and runs the same windows per
slice. Each slice receives the state it needs from other slices as a few pre-aggregated carry-over rows,
which are dropped afterwards. With a trailing window, a slice also receives the rows that expire in it, so
the boundaries account for those too. The sample only affects the boundaries: results are always exact.

Every frame starts at the key's first row, so it costs one update per row. A trailing sum is the
difference of two such frames; Spark's sliding frame would recompute the whole window for each row.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    from_json,
    get,
    inline,
    last,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, TimestampType

from tillwatch.functions.clock import to_micros
from tillwatch.functions.sampling import deterministic_uniform
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import HIGH_COMPRESSION_CODEC, cached, materialize

# Config key for the row count below which a key is never split.
MIN_SLICE_ROWS_CONF = "spark.tillwatch.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000
_SAMPLES_PER_SLICE = 64
_SLICES_PER_PARTITION = 4

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a frame from a key's first row to a bound relative to the current row.

    ``combine`` must ignore nulls and give the same result when applied to its own partial results,
    as ``sum``, ``min`` and ``max`` do. Create instances with the factory functions below.
    """

    combine: Aggregate
    value: Column
    last_row: int = Window.currentRow
    min_age: int | None = None
    combine_unordered: Aggregate | None = None


def so_far(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows and the current row."""
    return RunningAggregate(combine, value)


def running_exclusive(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows, excluding the current row."""
    return RunningAggregate(combine, value, last_row=-1)


def overall(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all of the key's rows."""
    return RunningAggregate(combine, value, last_row=Window.unboundedFollowing)


def up_to_now(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over rows at or before the current row's time, including all ties."""
    return RunningAggregate(combine, value, min_age=0)


def older(
    combine: Aggregate, value: Column, by_more_than: timedelta = timedelta(0)
) -> RunningAggregate:
    """Aggregate over rows strictly earlier than the current row's time minus ``by_more_than``."""
    return RunningAggregate(combine, value, min_age=to_micros(by_more_than) + 1)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries for hot keys, as a constant sorted array of (key hash, order columns) structs."""

    points: Column
    size: int
    key_hashes: list[int]

    def slices_of(self, positions: Column) -> Column:
        """Map each position in an array to the number of boundaries at or before it, using binary search."""
        strides = lit([2**power for power in reversed(range(self.size.bit_length()))])

        def binary_search(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(self.points, index + stride - 1) <= position, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return transform(positions, binary_search)


@dataclass(frozen=True)
class Timeline:
    """A skew-safe window partitioned by ``key`` (which may be empty) and sorted by ``order``, ascending.

    The order columns must be non-null and together unique within a key. The first is the time column
    that :func:`up_to_now` and :func:`older` compare, a timestamp or an integer. Sampling uses the last:
    if that is also the deduplication key, Spark pushes the sampling filter down to the scan.
    """

    key: Sequence[str]
    order: Sequence[str]

    def previous(self, *columns: str) -> RunningAggregate:
        """Select the previous row's order columns and ``columns`` as a struct; null for a key's first row."""
        row_struct = struct(*self.order, *columns)
        return RunningAggregate(
            partial(last, ignorenulls=True),
            row_struct,
            last_row=-1,
            combine_unordered=F.max,
        )

    def annotate(
        self,
        df: DataFrame,
        basis: DataFrame | None = None,
        /,
        **measures: RunningAggregate,
    ) -> DataFrame:
        """Add one column per measure, null where its frame is empty.

        Samples once to estimate key sizes and, only if any key is split, makes one pass to pre-aggregate its slices.
        Both steps read ``basis`` if given: the same rows, with every column the measures need, but cheaper to compute.
        """
        basis = self._valued(df if basis is None else basis, measures)
        boundaries = self._choose_cuts(basis, measures)
        # Measure values mostly duplicate existing columns, so compute them after the shuffle.
        if boundaries is None:
            partitioned_df = df.repartition(*self.key) if self.key else df
            return self._run_windows(
                self._valued(partitioned_df, measures), self.key, measures
            ).drop("_time")

        input_df = self._place(self._valued(df, {}), boundaries, measures).withColumn(
            "_resident", lit(True)
        )
        hot_keys_df = self._place(
            basis.filter(self._key_hash.isin(boundaries.key_hashes)),
            boundaries,
            measures,
        )
        carry_cols = {name: f"_handed_{name}" for name in measures}
        carry_dfs = [
            carry_df.withColumnsRenamed(carry_cols)
            for carry_df in self._hand_over(hot_keys_df, measures)
        ]
        value_exprs = {
            name: when(col("_resident"), local_value).otherwise(col(carry_cols[name]))
            for name, local_value in _values_for_slice(col("_slice"), measures).items()
        }
        sliced_df = (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                carry_dfs,
                input_df,
            )
            .repartition(*self.key, "_slice")
            .withColumns({name: measure.value for name, measure in measures.items()})
            .withColumns(value_exprs)
        )
        annotated_df = self._run_windows(sliced_df, [*self.key, "_slice"], measures)
        return annotated_df.filter("_resident").select(
            *dict.fromkeys([*df.columns, *measures])
        )

    def on_arrival(
        self,
        known: DataFrame,
        arrivals: DataFrame,
        arrival_order: Sequence[str],
        counts: Column,
        **measures: RunningAggregate,
    ) -> DataFrame:
        """Return each arrival's order columns and point-in-time measures over ``known``, itself and earlier arrivals.

        The order columns must be unique across all arrivals. An arrival that fails the ``counts`` predicate still gets
        a result, but is excluded from the measures of later arrivals.

        Arrivals may be out of order in event time, and comparing each with all earlier ones would be quadratic. Instead,
        the predecessors of a key's n-th arrival are split into one block per set bit of n. Each block is a separate
        timeline, to which its members contribute values and which arrivals in the next block of that size query. Blocks
        within a chunk, which is no larger than a slice, are all aggregated in one task. Only larger blocks are shuffled.
        """
        spark = arrivals.sparkSession
        arrival_timeline = Timeline(self.key, arrival_order)
        ranked_df = arrival_timeline.annotate(
            arrivals,
            _rank=running_exclusive(F.sum, lit(1)),
            _all=overall(F.sum, lit(1)),
        )
        rank = zeroifnull("_rank")
        chunk_level = _min_slice_rows(spark).bit_length() - 1

        def build_role(
            level: Column, block: Column, is_source: Column, is_query: Column
        ) -> Column:
            return struct(
                level.alias("_level"),
                block.alias("_block"),
                is_source.alias("_gives"),
                is_query.alias("_asks"),
            )

        def build_level_role(level: Column) -> Column:
            block = call_function("shiftright", rank, level)
            has_next = block < call_function("shiftright", col("_all") - 1, level)
            return build_role(
                level,
                shiftright(block, 1),
                (block % 2 == 0) & has_next & col("_counts"),
                block % 2 == 1,
            )

        def explode_roles(
            df: DataFrame,
            base_role: Column,
            levels: Column | None = None,
            *passthrough_cols: str,
        ) -> DataFrame:
            """Emit a row for ``base_role`` and one per level. Only the base row retains ``passthrough_cols``."""
            level_roles = (
                [] if levels is None else [transform(levels, build_level_role)]
            )
            roles_df = df.select(
                "*", inline(concat(array(base_role), *level_roles))
            ).filter("_gives OR _asks")
            # An arrival that ties with a known row on all order columns sorts first.
            tiebreaker = struct(*self.order[1:], "_gives").alias("_tie")
            contributions = [
                when(col("_gives"), col("_values")[name]).alias(name)
                for name in measures
            ]
            retained = [
                when(col("_level") < 0, col(name)).alias(name)
                for name in passthrough_cols
            ]
            return roles_df.select(
                *self.key,
                *self.order,
                "_chunk",
                "_level",
                "_block",
                "_asks",
                tiebreaker,
                *contributions,
                *retained,
            )

        true = lit(True)
        false = lit(False)
        zero = lit(0).cast("long")
        levels = sequence(lit(0), length(F.bin(col("_all") - 1)) - 1)
        local_levels = F.filter(levels, lambda n: n < chunk_level)
        shuffle_levels = F.filter(levels, lambda n: n >= chunk_level)
        values = struct(
            *[measure.value.alias(name) for name, measure in measures.items()]
        )
        block_measures = {
            name: replace(measure, value=col(name))
            for name, measure in measures.items()
        }
        block_timeline = Timeline(
            [*self.key, "_level", "_block"], [self.order[0], "_tie"]
        )

        # Rows are exploded after this shuffle, so its partitions must not be coalesced based on their pre-explode size.
        chunks_df = ranked_df.withColumns(
            {"_chunk": shiftright(rank, chunk_level), "_counts": counts}
        )
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(spark), *self.key, "_chunk"
        ).withColumn("_values", values)
        arrival_cols = ["_rank", "_all", "_counts", "_values"]
        blocks_df = block_timeline._valued(
            explode_roles(
                chunks_df,
                build_role(lit(-1), rank, true, true),
                local_levels,
                *arrival_cols,
            ),
            block_measures,
        )
        chunk_results_df = (
            block_timeline._run_windows(
                blocks_df, [*block_timeline.key, "_chunk"], block_measures
            )
            .filter("_asks")
            .groupBy(*self.key, "_chunk", *self.order)
            .agg(
                struct(*_aggregate_exprs(measures)).alias("_in_chunk"),
                *[first(name, True).alias(name) for name in arrival_cols],
            )
        )

        queries_df = explode_roles(
            chunk_results_df,
            build_role(lit(-1), zero, false, true),
            shuffle_levels,
            "_in_chunk",
        )
        history_df = explode_roles(
            known.withColumns({"_chunk": zero, "_values": values}),
            build_role(lit(-1), zero, true, false),
        )
        combined_df = history_df.unionByName(queries_df, allowMissingColumns=True).drop(
            "_chunk", *self.order[1:]
        )
        results_df = block_timeline.annotate(
            materialize(combined_df, compression=HIGH_COMPRESSION_CODEC),
            **block_measures,
        ).filter("_asks")
        partials_df = results_df.select(
            self.order[0], "_tie.*", inline(array(struct(*measures), "_in_chunk"))
        )
        return partials_df.groupBy(*self.order).agg(*_aggregate_exprs(measures))

    def _valued(
        self, df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        time = col(self.order[0])
        if isinstance(df.schema[self.order[0]].dataType, TimestampType):
            time = unix_micros(time)
        return df.withColumns(
            {"_time": time}
            | {name: measure.value for name, measure in measures.items()}
        )

    @property
    def _key_hash(self) -> Column:
        return xxhash64(lit(0), *self.key)

    def _position(self, df: DataFrame, age: int | None = None) -> Column:
        """Return a row's global sort position or, given ``age``, the first position at which it reaches that age."""
        time, tiebreakers = col("_time"), self.order[1:]
        if age is not None:
            time, tiebreakers = time + age, [
                lit(None).cast(df.schema[name].dataType).alias(name)
                for name in tiebreakers
            ]
        return struct(
            self._key_hash.alias("_key_hash"), time.alias("_time"), *tiebreakers
        )

    def _run_windows(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        measures: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        range_window = Window.partitionBy(*partition_cols).orderBy("_time")
        row_window = Window.partitionBy(*partition_cols).orderBy(
            "_time", *self.order[1:]
        )
        row_exprs, range_exprs = {}, {}
        for name, measure in measures.items():
            agg_expr = measure.combine(col(name))
            if measure.min_age is None:
                row_exprs[name] = agg_expr.over(
                    row_window.rowsBetween(Window.unboundedPreceding, measure.last_row)
                )
            else:
                range_exprs[name] = agg_expr.over(
                    range_window.rangeBetween(
                        Window.unboundedPreceding, -measure.min_age
                    )
                )
        # Apply the finer ordering first, so that row and range frames share one sort.
        return df.withColumns(row_exprs).withColumns(range_exprs)

    def _choose_cuts(
        self, df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> _SliceBoundaries | None:
        """Return slice boundaries for hot keys, at most a few per shuffle partition, or None if no key is hot."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        min_slice_rows = _min_slice_rows(df.sparkSession)
        samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
        draw = deterministic_uniform(self.order[-1], "timeline sizing")
        fraction = samples_per_slice / min_slice_rows
        lookbacks = sorted(
            {
                measure.min_age
                for measure in measures.values()
                if (measure.min_age or 0) > 1
            }
        )
        positions = array(*[self._position(df, age) for age in (None, *lookbacks)])

        with cached(
            df.filter(draw < fraction).select(
                draw.alias("draw"), positions.alias("places")
            )
        ) as sample_df:
            key_counts_df = sample_df.groupBy(col("places")[0]["_key_hash"]).count()
            total_rows, max_key_rows = [
                (count or 0) / fraction
                for count in key_counts_df.agg(F.sum("count"), F.max("count")).first()
            ]
            if max_key_rows <= max(min_slice_rows, total_rows / max(num_partitions, 2)):
                return None
            slice_rows = max(
                min_slice_rows,
                math.ceil(total_rows / (num_partitions * _SLICES_PER_PARTITION)),
            )
            subsample_df = sample_df.filter(
                col("draw") < samples_per_slice / slice_rows
            ).select(explode("places").alias("point"))
            rank = row_number().over(
                Window.partitionBy("point._key_hash").orderBy("point")
            )
            boundaries_df = subsample_df.withColumn("rank", rank).filter(
                col("rank") % samples_per_slice == 0
            )
            boundaries_json, num_boundaries, key_hashes = boundaries_df.agg(
                to_json(collect_list("point")),
                F.count("*"),
                collect_set("point._key_hash"),
            ).first()
        boundary_array = from_json(
            lit(boundaries_json), ArrayType(subsample_df.schema["point"].dataType)
        )
        return (
            _SliceBoundaries(sort_array(boundary_array), num_boundaries, key_hashes)
            if num_boundaries
            else None
        )

    def _place(
        self,
        df: DataFrame,
        boundaries: _SliceBoundaries,
        measures: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Add each row's slice index and, for each age, the first slice in which the row reaches that age."""
        ages = {"_slice": None} | {
            _first_slice_column(measure): measure.min_age
            for measure in measures.values()
        }
        positions = {name: self._position(df, age) for name, age in ages.items()}
        slice_indices = when(
            self._key_hash.isin(boundaries.key_hashes),
            boundaries.slices_of(array(*positions.values())),
        )
        return df.withColumn("_slices", slice_indices).withColumns(
            {
                name: zeroifnull(col("_slices")[index])
                for index, name in enumerate(positions)
            }
        )

    def _hand_over(
        self, sliced_df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> list[DataFrame]:
        """Build the carry-over rows that supply each slice with partial aggregates from other slices."""
        slice_cols = sorted({"_slice", *map(_first_slice_column, measures.values())})
        target_slice = col("_target")
        cross_slice_time = when(target_slice != col("_slice"), col("_time"))
        partials_df = materialize(
            sliced_df.withColumn("_target", explode(array_distinct(array(*slice_cols))))
            .withColumns(_values_for_slice(target_slice, measures))
            .groupBy(
                *self.key, target_slice.alias("_slice"), cross_slice_time.alias("_time")
            )
            .agg(*_aggregate_exprs(measures))
        )
        slice_totals_df = partials_df.groupBy(*self.key, "_slice").agg(
            *_aggregate_exprs(measures)
        )
        slice_window = Window.partitionBy(*self.key).orderBy("_slice")

        def aggregate_slices(
            start: int, end: int, selected_measures: Mapping[str, RunningAggregate]
        ) -> DataFrame:
            # These rows have a null time, so they sort first and are included in every frame.
            frame = slice_window.rowsBetween(start, end)
            totals = [
                measure.combine(col(name)).over(frame).alias(name)
                for name, measure in selected_measures.items()
            ]
            return slice_totals_df.select(*self.key, "_slice", *totals)

        carry_dfs = [aggregate_slices(Window.unboundedPreceding, -1, measures)]
        if lookahead_measures := {
            name: measure for name, measure in measures.items() if measure.last_row > 0
        }:
            carry_dfs.append(
                aggregate_slices(1, Window.unboundedFollowing, lookahead_measures)
            )
        if len(slice_cols) > 1:
            # Carry over rows that reach min_age in another slice, one per timestamp, skipping slices with no input
            # rows. The slice count is at most the number of boundaries plus hot keys, so the broadcast is safe.
            hashed_df = partials_df.withColumn("_key_hash", self._key_hash)
            nonempty_slices_df = broadcast(
                hashed_df.filter("_time IS NULL").select("_key_hash", "_slice")
            )
            carry_dfs.append(
                hashed_df.filter("_time IS NOT NULL").join(
                    nonempty_slices_df, ["_key_hash", "_slice"], "left_semi"
                )
            )
        return carry_dfs


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))


def _first_slice_column(measure: RunningAggregate) -> str:
    """Return the name of the column holding the first slice in which a row contributes to ``measure``."""
    return "_slice" if measure.min_age is None else f"_slice_at_age_{measure.min_age}"


def _values_for_slice(
    slice_index: Column, measures: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    """Return each measure's value where ``slice_index`` is the first slice it contributes to, and null otherwise."""
    return {
        name: when(col(_first_slice_column(measure)) == slice_index, col(name))
        for name, measure in measures.items()
    }


def _aggregate_exprs(measures: Mapping[str, RunningAggregate]) -> list[Column]:
    return [
        (measure.combine_unordered or measure.combine)(col(name)).alias(name)
        for name, measure in measures.items()
    ]
