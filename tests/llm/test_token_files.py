"""Round-trip tests for token files."""

from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tillwatch.llm.token_files import (
    CorruptChunkError,
    compress_chunks,
    read_span,
    read_token_files,
    write_token_files,
)
from tillwatch.llm.tokenizing import pack

END_ID = 2


def test_documents_round_trip_in_id_order(
    spark, configure, odd_docs, tokenizer_path, tokenizer, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    store_path = str(tmp_path / "store")
    write_token_files(
        odd_docs, store_path, tokenizer_path, END_ID, chunk_ids=100, segment_bytes=2_000
    )

    rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for _, text in rows
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            map(pack, ids),
        )
    )
    assert spark.read.parquet(f"{store_path}/shards").count() > 1
    assert collect_sorted_tuples(
        read_token_files(spark, store_path), "doc_id", "start", "token_ids"
    ) == sort_rows(expected)
    for min_id, max_id in [(10, 12), (-7, -7), (6, 7)]:
        expected_in_range = [
            row for row in expected if row[0] is not None and min_id <= row[0] <= max_id
        ]
        assert collect_sorted_tuples(
            read_token_files(spark, store_path, (min_id, max_id)),
            "doc_id",
            "start",
            "token_ids",
        ) == sort_rows(expected_in_range)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_same_id_are_distributed_across_shards_in_order(
    spark, configure, tokenizer_path, tokenizer, tmp_path, doc_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [prose(seed, 40) for seed in range(400)]
    store_path = str(tmp_path / "store")
    write_token_files(
        create_documents_df(spark, [(doc_id, text) for text in texts]),
        store_path,
        tokenizer_path,
        END_ID,
    )

    shard_sizes = [
        size
        for _, size in spark.read.parquet(f"{store_path}/segments")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 4
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in sorted(texts, key=str.encode)
    ]
    expected = zip(accumulate(map(len, ids), initial=0), map(pack, ids))
    assert collect_sorted_tuples(
        read_token_files(spark, store_path), "start", "token_ids"
    ) == sort_rows(expected)


def test_empty_input_writes_empty_store_that_rejects_overwrite(
    spark, no_docs, tokenizer_path, tmp_path
):
    write_token_files(no_docs, str(tmp_path), tokenizer_path, END_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(no_docs, str(tmp_path), tokenizer_path, END_ID)


@pytest.mark.parametrize("greatest", [0, 255, 65_535, 2**32 - 1])
def test_spans_round_trip_for_any_id_width(greatest):
    ids = np.random.default_rng(1).integers(
        0, greatest, 1_000, np.uint32, endpoint=True
    )
    index, frames = compress_chunks(ids, 64)
    for start, end in [(0, 1_000), (64, 128), (63, 65), (999, 1_000), (5, 5)]:
        assert read_span(index, frames, start, end).tolist() == ids[start:end].tolist()


def test_byte_planes_compress_better_than_raw_ids():
    ids = (np.random.default_rng(1).zipf(1.2, 200_000) % 50_000).astype("<u4")
    assert len(compress_chunks(ids)[1]) < 0.9 * len(zstandard.compress(ids.tobytes()))


def test_corrupt_chunk_is_detected_and_other_chunks_remain_readable():
    ids = np.random.default_rng(1).integers(0, 50_000, 200, np.uint32)
    index, frames = compress_chunks(ids, 100)
    # Deliberately corrupt one byte of the second chunk.
    corrupted = frames[:-1] + bytes([frames[-1] ^ 1])
    assert read_span(index, corrupted, 0, 100).tolist() == ids[:100].tolist()
    with pytest.raises(CorruptChunkError):
        read_span(index, corrupted, 100, 200)
