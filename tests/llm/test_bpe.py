"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    collect_sorted_tuples,
    unpack_token_ids,
)
from tillwatch.llm import bpe
from tillwatch.llm.tokenizing import (
    Encoder,
    to_token_id_array,
    pack,
    resolve_tokenizer_path,
    with_word_cache,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "</w>",
    "'s",
    " ",
    "\n",
    ".",
    ",",
    "É",
    "İ",
    "Σ",
    "\u0301",
    "The",
    "qz",
    "aaa",
    "7",
]


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return with_word_cache(
        bpe.FragmentEncoder(tokenizer_json).encode
    ), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_and_decoded_text_match_reference(odd_docs, name):
    path, (_, reference) = resolve_tokenizer_path(name), encoders(name)
    encoded_rows = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded_rows
    ]
    for decoded_df in (
        bpe.decode(bpe.encode(odd_docs, path), path),
        bpe.round_trip(odd_docs, path),
    ):
        assert collect_sorted_tuples(
            decoded_df.withColumn("ids", to_token_id_array("token_ids")),
            "doc_id",
            "ids",
            "text",
        ) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=12
    ).map("".join)
)
def test_encoding_matches_reference_for_arbitrary_text(name, text):
    encoder, reference = encoders(name)
    assert (
        unpack_token_ids(encoder(pa.array([text]))[0].as_py())
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_fragments_split_exactly_at_byte_pairs_absent_from_vocabulary(
    tokenizer_path, tokenizer
):
    encoder = bpe.FragmentEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    vocabulary = " ".join(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    pairs = [left + right for left in "abjqxz" for right in "abjqxz"]
    split_pairs = {pair for pair in pairs if encoder.fragments(pair) == list(pair)}
    assert split_pairs and split_pairs == {
        pair for pair in pairs if pair not in vocabulary
    }


def test_decode_skips_unknown_ids_and_treats_null_as_empty(
    spark, tokenizer_path, tokenizer
):
    encoded_df = spark.createDataFrame(
        [(1, pack([320, 4_000_000_000, 49_407])), (2, None)],
        "doc_id long, token_ids binary",
    )
    expected = [
        (1, tokenizer.decode([320, 49_407], skip_special_tokens=False)),
        (2, ""),
    ]
    assert (
        collect_sorted_tuples(bpe.decode(encoded_df, tokenizer_path), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(no_docs, tokenizer_path):
    assert (
        bpe.decode(bpe.encode(no_docs, tokenizer_path), tokenizer_path).collect() == []
    )


def test_rejects_tokenizer_option_that_changes_token_ids(
    no_docs, tokenizer_path, tmp_path
):
    tokenizer_config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(no_docs, str(tmp_path / "tokenizer.json"))
