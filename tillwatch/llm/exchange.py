"""Distributed exchange clustering: find the word classes that maximize a bigram model's likelihood on a corpus.

Based on Kneser and Ney (1993), and Uszkoreit and Brants (2008). Clustering operates on numbered *units*, each a word
or a group of rare words. Their bigram counts stay in a Spark table. In each round, tasks find the class with the
largest likelihood gain for each unit, and only those moves and the class bigram counts are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id

from tillwatch.llm.batches import releasing_memory
from tillwatch.llm.words import to_list_array, lengths_to_offsets
from tillwatch.sources.scratch import materialize

# The end-of-text unit, which also precedes a text's first word. Class 0 is reserved for it.
END_UNIT = 0

BIGRAM_COUNTS_SCHEMA = "block long, cells array<long>, counts array<long>"

_NUM_BLOCKS = 256
_MAX_BUFFERED_CELLS = 2_000_000

# Processing and serializing cells makes several copies of each, so work in chunks of about this size.
_CELLS_PER_CHUNK = 100_000

SparseCounts = tuple[np.ndarray, np.ndarray]


def tally_bigrams(
    streams: Iterable[np.ndarray], num_units: int
) -> Iterator[pa.RecordBatch]:
    """Compute per-task bigram counts for :func:`aggregate_neighbours`. Each stream must end with :data:`END_UNIT`.

    A cell encodes a (unit, neighbour) pair; predecessors are numbered after successors. The cells of a block of
    units are packed into one row, to avoid the overhead of a Spark row per bigram.
    """

    def count_cells(stream: np.ndarray) -> SparseCounts:
        previous = np.roll(stream, 1)
        successors = _slot(previous, num_units) * 2 * num_units + stream
        predecessors = _slot(stream, num_units) * 2 * num_units + num_units + previous
        return np.unique(np.concatenate([successors, predecessors]), return_counts=True)

    cells_per_block = 2 * num_units * _block_size(num_units)
    for buffer in _buffer_counts(map(count_cells, streams)):
        for cells, counts in _merge_counts_by_block(buffer, cells_per_block):
            blocks, sizes = np.unique(cells // cells_per_block, return_counts=True)
            list_columns = [
                to_list_array(values, lengths_to_offsets(sizes))
                for values in (cells, counts)
            ]
            yield pa.record_batch([blocks, *list_columns], ["block", "cells", "counts"])


def aggregate_neighbours(
    counts_df: DataFrame, num_units: int, fan_in: int = 64
) -> DataFrame:
    """Materialize ``(unit, neighbours, counts)``, with at most ``2 * num_units`` neighbours per row for any corpus.

    Partial counts are merged by tree aggregation, so no task reads the output of more than ``fan_in`` others.
    """

    def merge_partial(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells, counts = (
            to_list_array(values, [0, len(values)]) for values in _sum_counts(batches)
        )
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "cells": cells,
                "counts": counts,
                "source": [key[1].as_py()],
            }
        )

    def merge_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, counts = _sum_counts(batches)
        slots, sizes = np.unique(cells // (2 * num_units), return_counts=True)
        block, position = np.divmod(slots, _block_size(num_units))
        neighbours = (cells % (2 * num_units)).astype(np.int32)
        offsets = lengths_to_offsets(sizes)
        columns = [
            position * _NUM_BLOCKS + block,
            to_list_array(neighbours, offsets),
            to_list_array(counts, offsets),
        ]
        yield pa.record_batch(columns, ["unit", "neighbours", "counts"])

    num_sources = counts_df.rdd.getNumPartitions()
    counts_df = counts_df.withColumn("source", spark_partition_id())
    while num_sources > fan_in:
        groups = counts_df.withColumn("source", floor(col("source") / fan_in)).groupBy(
            "block", "source"
        )
        num_sources = math.ceil(num_sources / fan_in)
        counts_df = groups.applyInArrow(
            merge_partial, f"{BIGRAM_COUNTS_SCHEMA}, source long"
        )
    by_block = counts_df.groupBy("block")
    return materialize(
        by_block.applyInArrow(
            merge_final, "unit long, neighbours array<int>, counts array<long>"
        )
    )


def cluster(
    neighbours: DataFrame, num_units: int, num_classes: int, num_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts for the highest-likelihood assignment found.

    Units are initially assigned round-robin. Moves are evaluated independently but applied together and can cancel
    each other out, so each round holds a different third of the units fixed.
    """
    assignment = np.concatenate([[0], 1 + np.arange(num_units - 1) % (num_classes - 1)])
    history = [(assignment, class_bigrams(neighbours, assignment, num_classes))]
    for round_index in range(num_rounds):
        is_movable = (col("unit") != END_UNIT) & (
            pmod(F.hash("unit") % 3 + round_index, lit(3)) != 0
        )
        assignment = _apply_moves(neighbours.filter(is_movable), *history[-1])
        history.append((assignment, class_bigrams(neighbours, assignment, num_classes)))
    return max(history, key=lambda candidate: log_likelihood(candidate[1]))


def class_bigrams(
    neighbours: DataFrame, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Compute the class bigram count matrix. Both its size and the number of partial results collected are bounded."""

    @releasing_memory
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_classes * num_classes)
        for batch in _rebatch_by_size(batches):
            neighbour_ids = batch["neighbours"].flatten().to_numpy()
            counts = batch["counts"].flatten().to_numpy()
            unit_classes = np.repeat(
                assignment[batch["unit"].to_numpy()],
                batch["neighbours"].value_lengths(),
            )
            is_successor = neighbour_ids < len(assignment)
            total += np.bincount(
                unit_classes[is_successor] * num_classes
                + assignment[neighbour_ids[is_successor]],
                counts[is_successor],
                len(total),
            )
        yield pa.record_batch({"counts": to_list_array(total, [0, len(total)])})

    partial_counts = neighbours.mapInArrow(
        sum_partition, "counts array<double>"
    ).collect()
    return (
        np.array([row.counts for row in partial_counts])
        .reshape(-1, num_classes, num_classes)
        .sum(axis=0)
    )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum()


def move_gains(
    bigrams: np.ndarray,
    current_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit to each class after removing it from ``current_class``.

    ``outgoing`` and ``incoming`` count its bigrams with other units by class; ``self_loops`` counts those with itself.
    """
    remaining = bigrams.copy()
    class_totals = bigrams.sum(axis=1)
    unit_total = outgoing.sum() + self_loops
    remaining[current_class] -= outgoing
    remaining[:, current_class] -= incoming
    remaining[current_class, current_class] -= self_loops
    class_totals[current_class] -= unit_total

    def delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        return _n_log_n(counts + added) - _n_log_n(counts)

    affected = np.hstack([remaining[:, outgoing > 0], remaining[incoming > 0].T])
    gains = delta(
        affected, np.concatenate([outgoing[outgoing > 0], incoming[incoming > 0]])
    ).sum(axis=1)
    # On the diagonal, outgoing, incoming and self-loop counts all update the same cell.
    diagonal = remaining.diagonal()
    return (
        gains
        + delta(diagonal + outgoing, incoming + self_loops)
        - delta(diagonal, incoming)
        - 2 * delta(class_totals, unit_total)
    )


def _apply_moves(
    neighbours: DataFrame, assignment: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    num_units = len(assignment)
    num_classes = len(bigrams)

    @releasing_memory
    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bins = np.concatenate([assignment, assignment + num_classes])
        for batch in batches:
            new_classes = []
            for unit, neighbour_ids, counts in zip(
                batch["unit"].to_pylist(), batch["neighbours"], batch["counts"]
            ):
                neighbour_ids = neighbour_ids.values.to_numpy()
                counts = counts.values.to_numpy()
                current_class = assignment[unit]
                self_loops = counts[neighbour_ids == unit].sum()
                class_counts = np.bincount(
                    class_bins[neighbour_ids],
                    counts * (neighbour_ids % num_units != unit),
                    2 * num_classes,
                )
                gains = move_gains(
                    bigrams,
                    current_class,
                    class_counts[:num_classes],
                    class_counts[num_classes:],
                    self_loops,
                )
                best_class = 1 + gains[1:].argmax()
                new_classes.append(
                    best_class
                    if gains[best_class] > gains[current_class]
                    else current_class
                )
            yield pa.record_batch(
                {"unit": batch["unit"], "chosen": np.array(new_classes, np.int64)}
            )

    moves = neighbours.mapInArrow(propose_moves, "unit long, chosen long").toArrow()
    new_assignment = assignment.copy()
    new_assignment[moves["unit"].to_numpy()] = moves["chosen"].to_numpy()
    return new_assignment


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _block_size(num_units: int) -> int:
    return math.ceil(num_units / _NUM_BLOCKS)


def _slot(unit: np.ndarray, num_units: int) -> np.ndarray:
    """Renumber units round-robin across blocks, to avoid skew from frequent units sharing a block."""
    return unit % _NUM_BLOCKS * _block_size(num_units) + unit // _NUM_BLOCKS


def _chunk_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split items of the given sizes into consecutive index ranges of about :data:`_CELLS_PER_CHUNK` cells each."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // _CELLS_PER_CHUNK, prepend=-1)
    )
    return zip(starts, [*starts[1:], len(sizes)])


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the total length of the ``counts`` arrays in each."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in _chunk_ranges(batch["counts"].value_lengths().to_numpy())
        )


def _merge_counts_by_block(
    partial_counts: list[SparseCounts], cells_per_block: int
) -> Iterator[SparseCounts]:
    """Merge sorted partial counts, yielding a few complete blocks at a time."""
    bounds = np.array(
        [
            np.searchsorted(cells, np.arange(_NUM_BLOCKS + 1) * cells_per_block)
            for cells, _ in partial_counts
        ]
    )
    for start, end in _chunk_ranges(np.diff(bounds.sum(axis=0))):
        spans = [slice(offsets[start], offsets[end]) for offsets in bounds]
        if any(span.start < span.stop for span in spans):
            yield _merged(
                [
                    (cells[span], counts[span])
                    for (cells, counts), span in zip(partial_counts, spans)
                ]
            )


def _buffer_counts(
    partial_counts: Iterable[SparseCounts],
) -> Iterator[list[SparseCounts]]:
    """Yield buffers of partial counts. The same list is cleared and reused, so consume it before advancing."""
    buffer: list[SparseCounts] = []
    for partial in partial_counts:
        buffer.append(partial)
        if sum(len(cells) for cells, _ in buffer) >= _MAX_BUFFERED_CELLS:
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> SparseCounts:
    """Sum one or more rows of partial counts, holding only one buffer of input in memory at a time."""
    total: list[SparseCounts] = []
    chunks = (
        (batch["cells"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        for batch in _rebatch_by_size(batches)
    )
    for buffer in _buffer_counts(chunks):
        total = [_merged(total + buffer)]
    return total[0]


def _merged(partial_counts: list[SparseCounts]) -> SparseCounts:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(counts, starts)
