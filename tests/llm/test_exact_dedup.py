"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import octet_length

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
    split_words,
)
from tests.support.plans import get_final_plan
from tillwatch.llm.exact_dedup import drop_duplicates, mark_duplicates, md5_bytes
from tillwatch.llm.frames import BROADCAST_ROWS_KEY

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "ab c"),
    (21, "a b  c"),
    (22, "a\tb\n\rc"),
    (23, "a bc"),
    (24, "Abc"),
    (25, "abd"),
]


def colliding_hash(content):
    return octet_length(content) % 2


def sometimes_colliding_hash(content):
    return octet_length(content)


def expected_duplicate_groups() -> dict[str, list[tuple]]:
    """Group rows by text with whitespace removed, listing the row to keep first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(text))].append((doc_id, text))
    return groups


@pytest.mark.parametrize(
    ("content_hash", "broadcast_rows"),
    [(md5_bytes, 100), (colliding_hash, 0), (sometimes_colliding_hash, 100)],
)
def test_marks_all_rows_correctly_despite_hash_collisions(
    spark, configure, content_hash, broadcast_rows
):
    configure(BROADCAST_ROWS_KEY, broadcast_rows)
    marked_df = mark_duplicates(create_documents_df(spark, ROWS), content_hash)
    expected = [
        (
            doc_id,
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, rows in expected_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert collect_sorted_tuples(marked_df, *marked_df.columns) == sort_rows(expected)


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_keeps_one_row_per_group_with_all_columns(spark, content_hash):
    docs = create_documents_df(spark, ROWS)
    deduplicated_df = drop_duplicates(docs, content_hash)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "hash"
    ) == sort_rows((*rows[0], "hash") for rows in expected_duplicate_groups().values())


def test_plans_contain_no_python_udfs(odd_docs):
    for plan in (
        get_final_plan(mark_duplicates(odd_docs)),
        get_final_plan(drop_duplicates(odd_docs)),
    ):
        assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))


def test_joins_on_hash_only_when_there_are_no_collisions(odd_docs):
    assert "content" not in get_final_plan(mark_duplicates(odd_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_duplicates(no_docs).collect() == drop_duplicates(no_docs).collect() == []
    )
