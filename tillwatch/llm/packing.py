"""Hierarchical multi-length packing of documents into training sequences.

Short documents do not need a long context, and attention cost is quadratic in document length, so each document is
routed to the smallest window size that fits it. Tiers are packed from longest to shortest, leftover space is filled
from the shorter tiers, and each tier's sequences are grouped into cost-balanced training steps.

Documents are hash-partitioned into shards of bounded size, which also mixes sources and spreads out duplicates.
Each shard is tokenized and packed independently, so the result does not depend on the input partitioning.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import ROW_BYTES, rebatch_by_key
from tillwatch.llm.frames import select_texts
from tillwatch.llm.tokenizing import (
    make_encoder_factory,
    unpack_token_ids,
    pack_token_ids,
)
from tillwatch.llm.words import lengths_to_offsets
from tillwatch.session import get_shuffle_partitions

SHARD_BYTES = 8 << 20

# Each shard's sequence and step ids start at its shard number multiplied by this value.
_IDS_PER_SHARD = 1 << 32

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "replica",
)


@dataclass(frozen=True)
class PackingConfig:
    """Window sizes in ascending order, tokens per training step, and the number of replicas that share a step."""

    windows: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 32_768
    replicas: int = 8

    def __post_init__(self) -> None:
        if (
            not self.windows
            or self.windows[0] < 1
            or list(self.windows) != sorted(set(self.windows))
        ):
            raise ValueError("Window sizes must be positive and rising.")
        tokens_per_round = [window * self.replicas for window in self.windows]
        if min(self.replicas, self.step_tokens) < 1 or any(
            self.step_tokens % tokens for tokens in tokens_per_round
        ):
            raise ValueError(
                "A step must give each replica a whole number of windows of every size."
            )


class Segment(NamedTuple):
    """A contiguous span of one document's token ids. Segments sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and return one row per segment of a packed sequence.

    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the packed ``token_ids`` describe the segment. It starts
    at ``offset`` in sequence ``sequence_id`` of size ``window``, which ``replica`` trains on in step ``step_id``.

    Every token belongs to exactly one segment, and every sequence is full except a shard's last. A null or empty
    text yields only the EOS token, and a text longer than the largest window is split. Rows with null or duplicate
    ids are packed like any other. Empty input yields no segments.
    """
    texts_df = select_texts(docs)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, eos_id)
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is only split into several batches when it is skewed by many rows with the same id and text.
        rebatched = rebatch_by_key(batches, "shard", 2 * shard_bytes)
        for shard, shard_batches in groupby(
            rebatched, key=lambda batch: batch["shard"][0].as_py()
        ):
            sequence_ids = count(shard * _IDS_PER_SHARD)
            step_ids = count(shard * _IDS_PER_SHARD)
            for batch in shard_batches:
                yield from _build_segment_batches(
                    batch["doc_id"],
                    get_encoder()(batch["text"]),
                    config,
                    sequence_ids,
                    step_ids,
                )

    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded_df = texts_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    )
    # Hash partitioning on the shard number would cause skew, giving some tasks several times the average load.
    partitioned_df = sharded_df.repartitionById(
        min(num_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
    )
    schema = f"doc_id long, {', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, token_ids binary"
    return partitioned_df.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_shards, schema
    )


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed ``token_ids`` and the ``piece_lengths`` for its attention mask."""
    sorted_segments = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences_df = segments_df.groupBy(
        "sequence_id", "window", "step_id", "replica"
    ).agg(sorted_segments.alias("pieces"))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.withColumns(
        {"piece_lengths": col("pieces.length"), "token_ids": token_ids}
    ).drop("pieces")


def fill_windows(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Segment]]]:
    """Bin-pack documents of the given lengths into sequences, keyed by window size.

    Each sequence starts with the longest remaining segment in its tier. Segments that can no longer fill a
    window move down to the next tier.
    """
    max_window = windows[-1]
    pool = sorted(
        Segment(min(max_window, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_window)
    )
    remaining_tokens, packed = sum(lengths), {}
    for window, next_window in zip(windows[::-1], [*windows[-2::-1], 0]):
        packed[window] = []
        while (
            pool
            and pool[-1].length > next_window
            and (remaining_tokens >= window or not next_window)
        ):
            sequence = [_take_segment(pool, -1, window)]
            gap = window - sequence[0].length
            while gap and pool:
                sequence.append(_take_segment(pool, _find_best_fit(pool, gap), gap))
                gap -= sequence[-1].length
            remaining_tokens -= window - gap
            packed[window].append(sequence)
    return packed


def build_balanced_steps(
    sequences: list[list[Segment]], batch_size: int, num_replicas: int
) -> Iterator[list[tuple[int, list[Segment]]]]:
    """Group sequences of similar attention cost into steps, and assign them to replicas in zigzag order."""
    by_cost = sorted(
        sequences, key=lambda segments: -sum(segment.length**2 for segment in segments)
    )
    replica_order = [*range(num_replicas), *reversed(range(num_replicas))]
    for start in range(0, len(by_cost), batch_size):
        yield [
            (replica_order[i % len(replica_order)], segments)
            for i, segments in enumerate(by_cost[start : start + batch_size])
        ]


def _find_best_fit(pool: list[Segment], gap: int) -> int:
    """Return the index of a segment that fills ``gap`` exactly, alone or with one other segment.

    Fall back to the longest segment that fits, or to the shortest if none does.
    """
    num_fitting = bisect_left(pool, (gap + 1,))
    if num_fitting and pool[num_fitting - 1].length < gap:
        index = bisect_left(pool, (gap // 2 + 1,))
        while index < num_fitting:
            remainder = gap - pool[index].length
            if pool[bisect_left(pool, (remainder,))].length == remainder:
                return index
            index = bisect_left(pool, (pool[index].length + 1,))
    return max(0, num_fitting - 1)


def _take_segment(pool: list[Segment], index: int, capacity: int) -> Segment:
    """Pop a segment from the pool. If it exceeds ``capacity``, split it and reinsert the remainder."""
    segment = pool.pop(index)
    if segment.length <= capacity:
        return segment
    insort(
        pool,
        Segment(segment.length - capacity, segment.document, segment.start + capacity),
    )
    return segment._replace(length=capacity)


def _build_segment_batches(
    doc_ids: pa.Array,
    packed_ids: pa.Array,
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[pa.RecordBatch]:
    """Pack tokenized documents and yield one record batch of segments per training step."""
    flat_ids, offsets = unpack_token_ids(packed_ids)
    lengths = np.diff(offsets).tolist()
    for window, sequences in fill_windows(lengths, config.windows).items():
        for step, step_id in zip(
            build_balanced_steps(
                sequences, config.step_tokens // window, config.replicas
            ),
            step_ids,
        ):
            doc_indices = []
            numeric_rows = []
            token_slices = []
            for (replica, sequence), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, doc_index, start in sequence:
                    doc_indices.append(doc_index)
                    numeric_rows.append(
                        (
                            start,
                            length,
                            lengths[doc_index],
                            sequence_id,
                            offset,
                            window,
                            step_id,
                            replica,
                        )
                    )
                    token_slices.append(flat_ids[offsets[doc_index] + start :][:length])
                    offset += length
            columns = dict(zip(_NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T))
            token_ids = pack_token_ids(
                np.concatenate(token_slices), lengths_to_offsets(columns["length"])
            )
            yield pa.record_batch(
                {"doc_id": doc_ids.take(doc_indices), **columns, "token_ids": token_ids}
            )
