"""Helpers for token id columns, and encoders that cache tokenization per distinct word.

A text's token ids are stored *packed*, as one binary value of little-endian unsigned 32-bit integers. Spark can take
its length, slice it and hash it without decoding individual ids. Read it with ``numpy.frombuffer(value, "<u4")``.
"""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from tillwatch.llm.batches import make_arrow_udf, broadcast_factory, slice_by_bytes
from tillwatch.llm.words import Words, to_list_array, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Maps an array of texts to an array of packed token ids.
Encoder = Callable[[pa.Array], pa.Array]

# Mixes all ASCII whitespace with letters, digits and punctuation to test if a tokenizer uses it only as a delimiter.
_WHITESPACE_PROBE = " of the\tcat,\n\nit's  12\x0b3\x0c- .\r\nend "

# A Latin-1 word with an optional trailing comma or period, and probes to test if normalizing it preserves its ids.
_SIMPLE_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_SIMPLE_WORD_PROBES = ["The,", "Cat.", "ÉTÉ.", "straße,", "I", "a."]

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32

# Per-text tokenizer overhead is about the cost of one word, so uncached words are batched into delimited lines.
_WORDS_PER_LINE = 128
_WORD_SEPARATOR = "~"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def pack(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array of token ids at ``offsets`` and pack each slice into a binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(ids, offsets)`` without copying the ids. This is the inverse of :func:`pack_token_ids`."""
    packed = packed.cast(pa.binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], ID_TYPE),
        (byte_offsets - byte_offsets[0]) // ID_TYPE.itemsize,
    )


def token_count(packed: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (octet_length(packed) / ID_TYPE.itemsize).cast("long")


def to_token_id_array(packed: Column | str) -> Column:
    """Convert packed token ids to an array of longs. Null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        ids, offsets = unpack_token_ids(values)
        return to_list_array(ids.astype(np.int64), offsets)

    return make_arrow_udf(unpack, "array<long>")(coalesce(packed, lit(b"")))


def with_word_cache(encode: Callable[[list[str]], list[bytes]]) -> Encoder:
    """Wrap ``encode`` with a per-word cache, provided it treats whitespace only as a delimiter.

    The cache is bounded and fills in first-seen order, which favours frequent words. If the tokenizer is
    case-insensitive and splits off commas and periods, a word's variants share one entry. A tokenizer that encodes
    whitespace bypasses the cache and receives full texts.
    """
    if encode([_WHITESPACE_PROBE]) != [b"".join(encode(_WHITESPACE_PROBE.split()))]:
        return lambda texts: pa.array(encode(texts.to_pylist()), pa.binary())
    can_normalize = encode(_SIMPLE_WORD_PROBES) == encode(
        _normalize_simple_words(pa.array(_SIMPLE_WORD_PROBES)).to_pylist()
    )
    encode_uncached = _with_word_batching(encode)
    cache = pa.record_batch(
        {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    )

    def encode_with_cache(distinct_words: pa.Array) -> pa.Array:
        nonlocal cache
        distinct_words = distinct_words.cast(pa.string())
        # This argument order builds the hash table from the batch's words rather than the much larger cache.
        positions = pc.index_in(cache["word"], distinct_words)
        hits, cached_ids = positions.drop_null().to_numpy(), cache["ids"].filter(
            positions.is_valid()
        )
        misses = np.delete(np.arange(len(distinct_words)), hits)
        words = distinct_words.take(misses)
        new_entries = pa.record_batch({"word": words, "ids": encode_uncached(words)})
        if free_slots := _REMEMBERED_WORDS - len(cache):
            cacheable = new_entries.filter(
                pc.less_equal(pc.utf8_length(words), _MAX_CACHED_WORD_LENGTH)
            )
            cache = pa.concat_batches([cache, cacheable[:free_slots]])
        return pa.concat_arrays([cached_ids, new_entries["ids"]]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def normalize_and_encode(distinct_words: pa.Array) -> pa.Array:
        return _encode_via_distinct_words(
            _normalize_simple_words(distinct_words), encode_with_cache
        )

    return lambda texts: _encode_via_distinct_words(
        texts, normalize_and_encode if can_normalize else encode_with_cache
    )


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a factory that tasks call to get an encoder, which runs ``tokenizers`` and appends ``end_id`` to each text.

    Texts are not truncated. The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_encoder() -> Encoder:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = with_word_cache(
            lambda texts: [
                pack(encoding.ids)
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )
        return lambda texts: pa.concat_arrays(
            [
                pc.binary_join_element_wise(encode(batch), pack([end_id]), b"")
                for batch in slice_by_bytes(texts)
            ]
        )

    return broadcast_factory(spark, build_encoder)


def _with_word_batching(encode: Callable[[list[str]], list[bytes]]) -> Encoder:
    """Return an encoder that batches words into lines, or encodes them individually if the separator is ambiguous."""
    separator_ids = np.frombuffer(encode([_WORD_SEPARATOR])[0], ID_TYPE)

    def encode_individually(words: pa.Array) -> pa.Array:
        return pa.array(encode(words.to_pylist()), pa.binary())

    def encode_batched(words: pa.Array) -> pa.Array:
        has_separator = pc.match_substring(words, _WORD_SEPARATOR)
        batchable = (
            pc.if_else(has_separator, "", words).to_numpy(zero_copy_only=False).tolist()
        )
        starts = range(0, len(batchable), _WORDS_PER_LINE)
        lines = [
            f" {_WORD_SEPARATOR} ".join(
                [*batchable[start : start + _WORDS_PER_LINE], ""]
            )
            for start in starts
        ]
        ids = np.frombuffer(b"".join(encode(lines)), ID_TYPE)
        word_ends = np.flatnonzero(ids == separator_ids[0])
        if len(word_ends) != len(words):
            return encode_individually(words)
        packed = pack_token_ids(
            np.delete(ids, word_ends),
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
        )
        return pc.replace_with_mask(
            packed, has_separator, encode_individually(words.filter(has_separator))
        )

    return encode_batched if len(separator_ids) == 1 else encode_individually


def _encode_via_distinct_words(texts: pa.Array, encode_distinct: Encoder) -> pa.Array:
    words = Words.of(texts)
    ids, word_offsets = unpack_token_ids(
        encode_distinct(words.distinct).take(words.codes)
    )
    return pack_token_ids(ids, word_offsets[words.offsets])


def _normalize_simple_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split off a trailing comma or period in simple words; leave others unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN), normalized, words
    )
