"""Tests for the predefined LLM queries on the input tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

from tests.support.comparing import assert_same_rows
from tillwatch.llm import queries
from tillwatch.llm.tokenizing import pack


@pytest.fixture(scope="module")
def token_ids(small_data, tokenizer) -> dict[int, list[int]]:
    docs = pd.read_parquet(f"{small_data}/documents.parquet").sort_values("doc_id")
    return {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in docs.itertuples()
    }


def run_query_with_labels(query, spark, data_dir: str) -> pd.DataFrame:
    return (
        query(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )


def test_bpe_round_trip_matches_reference_tokenizer_digests(
    spark, small_data, tokenizer, token_ids
):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(pack(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_data), expected)


def test_token_files_contain_all_documents_in_order(spark, small_data, token_ids):
    start, expected = 0, []
    for doc_id, ids in token_ids.items():
        checksum = zlib.crc32(pack([*ids, 2]))
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids) + 1,
                "ids_crc32": checksum,
            }
        )
        start += len(ids) + 1
    assert_same_rows(queries.token_file_round_trip(spark, small_data), expected)


def test_at_most_one_packed_sequence_has_non_tier_length(spark, small_data, token_ids):
    lengths = Counter()
    for piece in queries.packed_pieces(spark, small_data).collect():
        assert piece.ids_crc32 == zlib.crc32(
            pack([*token_ids[piece.doc_id], 1][piece.start :][: piece.length])
        )
        lengths[piece.sequence_id] += piece.length
    assert lengths.total() == sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(length not in (512, 1024, 2048) for length in lengths.values()) <= 1


def test_exact_duplicates_match_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)


def test_page_main_text_matches_article_text(spark, medium_data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pd.read_parquet(f"{medium_data}/pages.parquet")
    actual = (
        queries.page_main_text(spark, medium_data).select("page_id", "text").collect()
    )
    assert dict(actual) == dict(
        zip(pages.page_id, pages.html.map(extract_article_text))
    )


def test_quality_classifier_agrees_with_unseen_labels(spark, medium_data):
    scores = run_query_with_labels(queries.quality_scores, spark, medium_data)
    assert (scores.kept == scores.quality).groupby(scores.quality).mean().min() > 0.98


def test_quality_rules_keep_good_documents_and_drop_bad_ones(spark, medium_data):
    results = run_query_with_labels(
        queries.quality_rule_verdicts, spark, medium_data
    ).query("not base_failed")
    assert (results.kept == results.quality).groupby(
        results.quality
    ).mean().min() > 0.97


def test_detects_toxicity_in_held_out_documents(spark, medium_data):
    scores = run_query_with_labels(queries.toxicity_scores, spark, medium_data)
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    positive_rates = scores.query("held_out").groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8


def test_held_out_labels_do_not_leak_into_lexicon(spark, medium_data, tmp_path):
    labels = pd.read_parquet(f"{medium_data}/labels.parquet")
    # Deliberately invert the held-out labels.
    labels["toxic"] ^= labels.doc_id.map(
        lambda doc_id: int(zlib.crc32(str(doc_id).encode()) % 3 == 1)
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{medium_data}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert queries.train_toxicity_lexicon(
        spark, str(tmp_path)
    ) == queries.train_toxicity_lexicon(spark, medium_data)


def test_language_model_beats_baseline_on_held_out_documents(spark, medium_data):
    scores = queries.language_model_scores(spark, medium_data).toPandas()
    held_out = scores.query("held_out")
    assert set(scores.train_tokens) == {scores.query("not held_out").n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_identical_texts_share_a_component(spark, medium_data):
    rows = queries.simhash_components(spark, medium_data).toPandas()
    rows = rows.merge(pd.read_parquet(f"{medium_data}/documents.parquet"), how="right")
    assert (rows.component_id <= rows.doc_id).all() and rows.groupby(
        "text"
    ).component_id.nunique().max() == 1
