"""On-disk token id storage, compressed with byte-plane shuffling.

Token ids are split into fixed-size chunks. Each chunk is transposed into one plane per byte position, and each
plane is compressed as a separate zstandard frame: the high-byte planes are nearly constant and compress better
apart from the low-byte ones. A chunk index records frame offsets, so readers decompress only the chunks they need.

A store is a directory with two Parquet tables, which Spark commits safely on any file system:

``segments``
    One row per batch of complete documents, ordered by ``doc_id``: their ids and token counts, the chunk index, and
    the frames. The rows written by one task form a shard.
``shards``
    The global token offset of each shard. It is written last, so its presence marks the store as complete.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.batches import rebatch_by_key
from tillwatch.llm.frames import select_texts
from tillwatch.llm.tokenizing import (
    ID_TYPE,
    make_encoder_factory,
    unpack_token_ids,
    pack_token_ids,
)
from tillwatch.llm.words import lengths_to_offsets
from tillwatch.sources.tables import create_local_dataframe

CHUNK_IDS = 1 << 16
SEGMENT_BYTES = 2 << 20

# Text prefix length in the range partition key. Rows with the same id may span shards if their prefixes differ.
_BOUNDARY_CHARS = 32

_CHUNK_TYPE = pa.struct(
    [
        ("first_id", pa.int64()),
        ("first_byte", pa.int64()),
        ("plane_bytes", pa.list_(pa.int32())),
        ("crc32", pa.int64()),
    ]
)
_SEGMENTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("start_in_shard", pa.int64()),
        ("n_tokens", pa.int64()),
        ("min_doc_id", pa.int64()),
        ("max_doc_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("chunk_index", pa.list_(_CHUNK_TYPE)),
        ("frames", pa.binary()),
    ]
)
_SHARDS_SCHEMA = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64())])

# The frames are already compressed. Small row groups bound reader memory and allow pruning by document id.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptChunkError(ValueError):
    """Raised when a chunk cannot be decompressed or fails its checksum."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = CHUNK_IDS,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new directory in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Null document ids sort first. Rows sharing an id are all
    written, ordered by text, and large groups may span several tasks. Empty input produces an empty store.
    Each segment holds the tokens for about ``segment_bytes`` of text, or for a single larger document.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_path, end_id)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in rebatch_by_key(batches, "shard", segment_bytes):
            ids, offsets = unpack_token_ids(get_encoder()(batch["text"]))
            chunk_index, frames = compress_chunks(ids, chunk_ids)
            segment = {
                "shard": batch["shard"][0].as_py(),
                "start_in_shard": tokens_written,
                "n_tokens": len(ids),
                "min_doc_id": pc.min(batch["doc_id"]).as_py(),
                "max_doc_id": pc.max(batch["doc_id"]).as_py(),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets),
                "chunk_index": chunk_index,
                "frames": frames,
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENTS_SCHEMA)
            tokens_written += len(ids)

    # Sort before tokenizing: text is smaller than its token ids, and range partitioning needs an extra input scan.
    partitioned_docs = select_texts(docs).repartitionByRange(
        "doc_id", left("text", lit(_BOUNDARY_CHARS))
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    segments = sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_segments, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    segments.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/segments")

    shard_sizes = sorted(
        _read_parquet(spark, f"{path}/segments", _SEGMENTS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    shard_offsets = zip(
        (shard for shard, _ in shard_sizes),
        accumulate((size for _, size in shard_sizes), initial=0),
    )
    create_local_dataframe(
        spark, shard_offsets, from_arrow_schema(_SHARDS_SCHEMA)
    ).coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, token_ids)`` for each stored document, where ``start`` is its global token offset.

    If ``doc_id_range`` is set, only documents in that inclusive range are returned and only their chunks are
    decompressed. A checksum mismatch raises :class:`CorruptChunkError`.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = segment["doc_ids"].values
            offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
            if doc_id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + np.searchsorted(
                    non_null_ids, doc_id_range[0], "left"
                )
                end = max(
                    start,
                    doc_ids.null_count
                    + np.searchsorted(non_null_ids, doc_id_range[1], "right"),
                )
                doc_ids = doc_ids[start:end]
                offsets = offsets[start : end + 1]
            ids = read_span(
                segment["chunk_index"].as_py(),
                segment["frames"].as_py(),
                offsets[0],
                offsets[-1],
            )
            global_offsets = (
                segment["shard_start"].as_py()
                + segment["start_in_shard"].as_py()
                + offsets[:-1]
            )
            packed = pack_token_ids(ids, offsets - offsets[0])
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": global_offsets, "token_ids": packed}
            )

    segments = _read_parquet(spark, f"{path}/segments", _SEGMENTS_SCHEMA)
    if doc_id_range:
        segments = segments.where(
            (col("max_doc_id") >= doc_id_range[0])
            & (col("min_doc_id") <= doc_id_range[1])
        )
    # The shards table has one row per write task, so it is small enough to broadcast.
    with_shard_offsets = segments.join(
        broadcast(_read_parquet(spark, f"{path}/shards", _SHARDS_SCHEMA)), "shard"
    )
    return with_shard_offsets.mapInArrow(
        decode_segments, "doc_id long, start long, token_ids binary"
    )


def compress_chunks(
    ids: np.ndarray, chunk_ids: int = CHUNK_IDS
) -> tuple[list[dict], bytes]:
    """Compress token ids and return the chunk index and frames. All-zero high-byte planes are omitted."""
    compressor = zstandard.ZstdCompressor()
    index, frames = [], bytearray()
    for start in range(0, len(ids), chunk_ids):
        chunk = np.ascontiguousarray(ids[start : start + chunk_ids], ID_TYPE)
        byte_width = (int(chunk.max()).bit_length() + 7) // 8
        planes = [
            compressor.compress(plane.tobytes())
            for plane in _byte_planes(chunk)[: max(1, byte_width)]
        ]
        sizes = [len(plane) for plane in planes]
        index.append(
            {
                "first_id": start,
                "first_byte": len(frames),
                "plane_bytes": sizes,
                "crc32": zlib.crc32(chunk),
            }
        )
        frames += b"".join(planes)
    return index, bytes(frames)


def read_span(index: list[dict], frames: bytes, start: int, end: int) -> np.ndarray:
    """Return a segment's token ids at positions ``[start, end)``, decompressing only the overlapping chunks."""
    if start == end:
        return np.empty(0, ID_TYPE)
    first, last = (
        np.searchsorted(
            [chunk["first_id"] for chunk in index], [start, end - 1], "right"
        )
        - 1
    )
    ids = np.concatenate(
        [_decompress_chunk(chunk, frames) for chunk in index[first : last + 1]]
    )
    return ids[start - index[first]["first_id"] : end - index[first]["first_id"]]


def _decompress_chunk(chunk: dict, frames: bytes) -> np.ndarray:
    offsets = list(accumulate(chunk["plane_bytes"], initial=chunk["first_byte"]))
    try:
        planes = [
            zstandard.decompress(frames[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
    except zstandard.ZstdError as error:
        raise CorruptChunkError(
            f"The chunk at id {chunk['first_id']} of its segment cannot be decompressed."
        ) from error
    ids = np.zeros(len(planes[0]), ID_TYPE)
    for target, plane in zip(_byte_planes(ids), planes):
        target[:] = np.frombuffer(plane, np.uint8)
    if zlib.crc32(ids) != chunk["crc32"]:
        raise CorruptChunkError(
            f"The chunk at id {chunk['first_id']} of its segment fails its checksum."
        )
    return ids


def _byte_planes(ids: np.ndarray) -> np.ndarray:
    """Return a view of ``ids`` with one row per byte position, least significant first."""
    return ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T


def _read_parquet(spark: SparkSession, path: str, schema: pa.Schema) -> DataFrame:
    return spark.read.schema(from_arrow_schema(schema)).parquet(path)
