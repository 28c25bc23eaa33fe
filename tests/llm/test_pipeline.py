"""Test the corpus pipeline stages individually and end to end."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    make_junk_text,
    prose,
    collect_sorted_tuples,
    make_toxic_text,
)

FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a corpus of clean documents (ids below 200), then toxic text, junk, and whitespace and case variants."""
    texts = {seed: prose(seed) for seed in range(200)}
    texts |= {seed: make_toxic_text(seed, INSULTS) for seed in range(200, 240)}
    texts |= {seed: make_junk_text(seed) for seed in range(240, 280)}
    texts |= {280 + seed: prose(seed).replace("\n", " ") for seed in range(10)}
    texts |= {
        290 + seed: prose(seed).replace(" the ", " The ", 1) for seed in range(10, 20)
    }
    path = tmp_path_factory.mktemp("corpus")
    docs_pdf = pd.DataFrame({"doc_id": list(texts), "text": list(texts.values())})
    docs_pdf.to_parquet(path / "documents.parquet")
    docs_pdf[["doc_id"]].assign(
        toxic=docs_pdf.doc_id.between(200, 239).astype(int)
    ).to_parquet(path / "labels.parquet")
    return str(path)


def test_packs_exactly_the_clean_deduplicated_documents(spark, folder):
    pieces_pdf = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces_pdf.doc_id) == set(range(200))
    assert (
        pieces_pdf.groupby("doc_id")
        .length.sum()
        .equals(pieces_pdf.groupby("doc_id").doc_tokens.max())
    )


@pytest.mark.parametrize(("name", "stage"), FILTERS, ids=[name for name, _ in FILTERS])
def test_filters_return_unmodified_rows_for_edge_case_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    filtered_df = stage(spark, odd_docs, folder)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert (
        {(12, prose(3)), (None, prose(4))}
        <= set(collect_sorted_tuples(filtered_df, "doc_id", "text"))
        <= set(EDGE_CASE_ROWS)
    )
    assert stage(spark, no_docs, folder).collect() == []


def test_packing_handles_edge_case_and_empty_input(spark, folder, odd_docs, no_docs):
    assert corpus_pipeline.pack(spark, odd_docs, folder).where(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)
    assert corpus_pipeline.pack(spark, no_docs, folder).collect() == []
