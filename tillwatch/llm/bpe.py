"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

Two bytes that are not adjacent in any vocabulary token can never be merged into one token, so it is always
safe to split between them. The resulting fragments are merged independently and their ids concatenated.
This keeps the merge queues short and allows a cached fragment to be reused by every word that contains it.
"""

import heapq
import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from tillwatch.llm.batches import make_arrow_udf, broadcast_factory, to_struct_array
from tillwatch.llm.frames import select_texts
from tillwatch.llm.tokenizing import Encoder, unpack_token_ids, pack, with_word_cache
from tillwatch.llm.words import to_list_array, lengths_to_offsets, segment_sums

# Tokenizer options that would change the token ids and are not implemented here.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_FRAGMENT_CACHE_SIZE = 1 << 16
_MAX_CACHED_FRAGMENT_LENGTH = 32


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for each row, with packed ids that match the ``tokenizers`` library.

    The file must define a byte-level BPE model. Special tokens are not added, but any that appear in the text
    are encoded. Null or empty text yields no ids, and text is never truncated. Rows are encoded independently
    without a shuffle, so null and duplicate document ids pass through.
    """
    get_encoder = _broadcast_encoder(docs_df.sparkSession, tokenizer_path)
    encode_udf = make_arrow_udf(lambda texts: get_encoder()(texts), "binary")
    return select_texts(docs_df).select("doc_id", encode_udf("text").alias("token_ids"))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Special tokens are kept, out-of-vocabulary ids are skipped, and null decodes to an empty string. If
    the file defines no decoder, tokens are joined with spaces, as in the ``tokenizers`` library.
    """
    get_decoder = _broadcast_decoder(encoded_df.sparkSession, tokenizer_path)
    decode_udf = make_arrow_udf(lambda packed: get_decoder()(packed), "string")
    return encoded_df.withColumn("text", decode_udf(coalesce("token_ids", lit(b""))))


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""
    get_encoder = _broadcast_encoder(docs_df.sparkSession, tokenizer_path)
    get_decoder = _broadcast_decoder(docs_df.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        return to_struct_array(token_ids=ids, text=get_decoder()(ids))

    round_trip_udf = make_arrow_udf(encode_and_decode, "token_ids binary, text string")
    return (
        select_texts(docs_df)
        .select("doc_id", round_trip_udf("text").alias("both"))
        .select("doc_id", "both.*")
    )


class FragmentEncoder:
    """BPE encoder that applies a tokenizer file's merges after running its configured normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids: dict[str, int] = model["vocab"]
        self._word_end: str = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        subwords = (token.removesuffix(self._word_end) for token in self._ids)
        self._joinable = {
            subword[pos : pos + 2]
            for subword in subwords
            for pos in range(len(subword) - 1)
        }
        self._added = {
            token["content"]: pack([token["id"]]) for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._remembered = lru_cache(_FRAGMENT_CACHE_SIZE)(self._encode_fragment)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each text."""
        return [
            b"".join(map(self._encode_part, self._added_pattern.split(text)))
            for text in texts
        ]

    def fragments(self, pretoken: str) -> list[str]:
        """Split a pre-token at its forced boundaries. Each character represents one byte."""
        boundaries = [
            pos
            for pos in range(1, len(pretoken))
            if pretoken[pos - 1 : pos + 1] not in self._joinable
        ]
        return (
            [
                pretoken[start:end]
                for start, end in zip([0, *boundaries], [*boundaries, None])
            ]
            if boundaries
            else [pretoken]
        )

    def _encode_part(self, part: str) -> bytes:
        if part in self._added:
            return self._added[part]
        encoded = []
        normalized = self._normalizer.normalize_str(part) if self._normalizer else part
        for pretoken, _ in self._splitter.pre_tokenize_str(normalized):
            fragments = self.fragments(pretoken)
            for i, fragment in enumerate(fragments, start=1):
                encode_fn = (
                    self._remembered
                    if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH
                    else self._encode_fragment
                )
                encoded.append(encode_fn(fragment, i == len(fragments)))
        return b"".join(encoded)

    def _encode_fragment(self, fragment: str, is_word_end: bool) -> bytes:
        """Apply merges lowest rank first, breaking ties leftmost first, in O(n log n) time for n bytes."""
        get_merge = self._merges.get
        tokens: list[int | None] = [self._ids[byte] for byte in fragment]
        if is_word_end:
            tokens[-1] = self._ids[fragment[-1] + self._word_end]
        queue = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(tokens, tokens[1:])))
            if merge
        ]
        heapq.heapify(queue)
        # Doubly linked list with a trailing sentinel that serves as the neighbour at both ends.
        tokens.append(None)
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        while queue:
            merge, pos = heapq.heappop(queue)
            second_pos = next_pos[pos]
            if get_merge((tokens[pos], tokens[second_pos])) is not merge:
                continue
            token, left, right = merge[1], prev_pos[pos], next_pos[second_pos]
            tokens[pos], tokens[second_pos] = token, None
            next_pos[pos], prev_pos[right] = right, pos
            if merge := get_merge((tokens[left], token)):
                heapq.heappush(queue, (merge, left))
            if merge := get_merge((token, tokens[right])):
                heapq.heappush(queue, (merge, pos))
        return pack([token for token in tokens if token is not None])


def _broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer_options(json.loads(tokenizer_json))
    return broadcast_factory(
        spark, lambda: with_word_cache(FragmentEncoder(tokenizer_json).encode)
    )


def _broadcast_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return broadcast_factory(spark, lambda: _build_decoder(tokenizer_json))


def _build_decoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens_by_id = pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
        pa.string(),
    )
    vocab_mask = pa.concat_arrays(
        [tokens_by_id.is_valid(), pa.array([False])]
    ).to_numpy(zero_copy_only=False)
    decoder = tokenizer.decoder

    def decode_packed(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_token_ids(packed)
        in_vocab = vocab_mask.take(ids, mode="clip")
        tokens = to_list_array(
            tokens_by_id.take(ids[in_vocab]),
            lengths_to_offsets(segment_sums(in_vocab, offsets)),
        )
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(decoder.decode, tokens.to_pylist()), pa.string())

    return decode_packed


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer_types = {
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    }
    if model["type"] != "BPE" or "ByteLevel" not in pre_tokenizer_types:
        raise ValueError("The tokenizer is not a byte-level BPE model.")
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _ADDED_TOKEN_OPTIONS
        if any(token.get(name) for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"These options of the tokenizer are not supported: {', '.join(unsupported)}."
        )
