"""Tests for the word cache, which encodes each distinct word once and batches tokenizer calls."""

import pyarrow as pa
import pytest

from tillwatch.llm import tokenizing
from tillwatch.llm.tokenizing import pack, with_word_cache


def test_new_words_are_batched_and_cached_words_skip_tokenizer(tokenizer):
    tokenizer_inputs = []

    def encode(texts):
        tokenizer_inputs.extend(texts)
        return [
            pack(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
        ]

    texts = [" ".join(f"word{number}" for number in range(2_000)), ""]
    encoder = with_word_cache(encode)
    expected = encode(texts)
    for max_texts in (20, 0):
        tokenizer_inputs.clear()
        assert encoder(pa.array(texts)).to_pylist() == expected
        assert len(tokenizer_inputs) <= max_texts


@pytest.mark.parametrize(
    ("old", "new"),
    [("~", "~"), ("^", "~"), ("~", "")],
    ids=["plain", "ambiguous", "dropped"],
)
def test_cached_ids_match_uncached_regardless_of_separator_encoding(
    tokenizer, monkeypatch, old, new
):
    def encode(texts):
        return [
            pack(tokenizer.encode(text.replace(old, new), add_special_tokens=False).ids)
            for text in texts
        ]

    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 5)
    # Synthetic, deliberately garbled text.
    texts = [
        "a ~ b~c ~~ ^ d^e",
        "\u00a0 \u0301x <|endoftext|> it's ΟΔΟΣ",
        "",
        "a ^ " + "long" * 20,
    ]
    encoder = with_word_cache(encode)
    for batch in (texts, texts[1:], texts[2:3], texts):
        assert encoder(pa.array(batch)).to_pylist() == encode(batch)
