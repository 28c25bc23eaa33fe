"""Test that sequence packing preserves every token and needs minimal padding."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    collect_sorted_tuples,
    unpack_token_ids,
)
from tests.support.comparing import group_rows, collect_rows
from tillwatch.llm.packing import (
    PackingConfig,
    assemble_sequences,
    build_balanced_steps,
    fill_windows,
    pack_documents,
)

END_ID = 1
ROWS = [
    (doc_id, prose(doc_id, random.Random(doc_id).choice([5, 40, 90, 200, 900])))
    for doc_id in range(300)
]


def encode_with_end_id(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tokenizer_path, tokenizer
):
    pieces_df = pack_documents(
        create_documents_df(spark, ROWS), tokenizer_path, END_ID, shard_bytes=200_000
    )
    pieces = sorted(collect_rows(pieces_df), key=lambda piece: piece["start"])
    by_document = group_rows(pieces, "doc_id")
    for doc_id, text in ROWS:
        expected_ids = encode_with_end_id(tokenizer, text)
        assert (
            unpack_token_ids(
                b"".join(piece["token_ids"] for piece in by_document[doc_id])
            )
            == expected_ids
        )
        for piece in by_document[doc_id]:
            assert (
                unpack_token_ids(piece["token_ids"])
                == expected_ids[piece["start"] : piece["start"] + piece["length"]]
            )
            assert piece["doc_tokens"] == len(expected_ids)

    by_sequence = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    underfilled_per_shard = Counter()
    for sequence in collect_rows(assemble_sequences(pieces_df)):
        sequence_pieces = by_sequence.pop(sequence["sequence_id"])
        assert [piece["offset"] for piece in sequence_pieces] == [
            sum(sequence["piece_lengths"][:n]) for n in range(len(sequence_pieces))
        ]
        assert sequence["token_ids"] == b"".join(
            piece["token_ids"] for piece in sequence_pieces
        )
        assert sum(sequence["piece_lengths"]) <= sequence["window"]
        underfilled_per_shard[sequence["sequence_id"] >> 32] += (
            sum(sequence["piece_lengths"]) < sequence["window"]
        )
    assert (
        not by_sequence
        and len(underfilled_per_shard) > 1
        and max(underfilled_per_shard.values()) <= 1
    )


def test_result_is_independent_of_partitioning_and_batch_size(
    spark, configure, tokenizer_path
):
    def pack_with_partitions(num_partitions: int) -> list[tuple]:
        configure("spark.sql.shuffle.partitions", num_partitions)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7 * num_partitions)
        pieces_df = pack_documents(
            create_documents_df(spark, ROWS, num_partitions),
            tokenizer_path,
            END_ID,
            shard_bytes=100_000,
        )
        return collect_sorted_tuples(pieces_df, *pieces_df.columns)

    assert pack_with_partitions(1) == pack_with_partitions(5)


def test_preserves_all_tokens_for_edge_case_and_heavily_duplicated_rows(
    spark, tokenizer_path, tokenizer
):
    rows = [*EDGE_CASE_ROWS, *[(1, prose(5, 30))] * 300]
    pieces = collect_rows(
        pack_documents(
            create_documents_df(spark, rows), tokenizer_path, END_ID, shard_bytes=10_000
        )
    )
    actual = Counter(
        (piece["doc_id"], token)
        for piece in pieces
        for token in unpack_token_ids(piece["token_ids"])
    )
    assert actual == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in encode_with_end_id(tokenizer, text)
    )
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )


def test_empty_input_returns_no_pieces(no_docs, tokenizer_path):
    assert pack_documents(no_docs, tokenizer_path, END_ID).collect() == []


def test_documents_are_bucketed_by_length_and_fill_gaps_in_larger_windows():
    packed = fill_windows([13, 3, 7, 1, 2, 2], (4, 8, 16))
    lengths = {
        window: [[piece.length for piece in pieces] for pieces in packed[window]]
        for window in packed
    }
    assert lengths == {16: [[13, 3]], 8: [[7, 1]], 4: [[2, 2]]}


def test_documents_that_fit_a_window_are_rarely_split_and_steps_are_balanced():
    rng = random.Random(1)
    lengths = [1 + int(rng.lognormvariate(6.3, 1.0)) for _ in range(3_000)]
    packed = fill_windows(lengths, PackingConfig().windows)
    num_pieces = sum(
        len(sequence) for sequences in packed.values() for sequence in sequences
    )
    assert num_pieces < 1.1 * sum(-(-length // 2048) for length in lengths)

    total_max_cost = total_mean_cost = 0
    for step in build_balanced_steps(packed[2048], 16, 4):
        costs = Counter()
        for replica, sequence in step:
            costs[replica] += sum(piece.length**2 for piece in sequence)
        total_max_cost = total_max_cost + max(costs.values())
        total_mean_cost = total_mean_cost + costs.total() / 4
    assert total_max_cost < 1.01 * total_mean_cost


@pytest.mark.parametrize(
    "settings",
    [{"windows": ()}, {"windows": (8, 4)}, {"step_tokens": 1_000}, {"replicas": 0}],
)
def test_rejects_invalid_packing_config(settings):
    with pytest.raises(ValueError):
        PackingConfig(**settings)
