"""Vectorized word operations on batches of texts, using flat arrays. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Characters that are common in menus, tables and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Letters, optionally joined by apostrophes or hyphens and surrounded by normal sentence punctuation.
PLAIN_WORD_PATTERN = (
    r"""^["'(¿¡«“]?[\pL\pM]+(?:['’-][\pL\pM]+)*["')»”]?[.,;:!?]?["')»”]?$"""
)

# A word that ends a sentence with a single punctuation mark.
SENTENCE_END_PATTERN = r"""[^.!?][.!?。]["')»”]?$"""

# Fibonacci hashing multiplier.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def factorize_keys(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first occurrence."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a key after its first."""
    return np.diff(np.maximum.accumulate(factorize_keys(keys)), prepend=-1) == 0


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


def hash_buckets(bits: int, *columns: np.ndarray) -> np.ndarray:
    """Hash each row of the given integer columns into one of ``2 ** bits`` buckets."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = ((hashes ^ (hashes >> 32)) + column.astype(np.uint64)) * _GOLDEN_RATIO
    return (hashes >> (64 - bits)).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    This lets string operations run once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The texts must not be null."""
        parts = pc.ascii_split_whitespace(texts)
        flat_parts = parts.flatten()
        # Leading or trailing whitespace produces an empty string.
        is_word = pc.binary_length(flat_parts).to_numpy() > 0
        encoded = flat_parts.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(segment_sums(is_word, parts.offsets.to_numpy()))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per distinct word to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return segment_sums(word_values, self.offsets)

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values within each text, returning 0 for texts with no words."""
        return self.total(word_values) / np.maximum(self.counts, 1)

    def previous(self, word_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Return each word's preceding value (lag), using ``fill_value`` for the first word of a text."""
        shifted = np.roll(word_values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = fill_value
        return shifted

    def following(self, word_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Return each word's next value (lead), using ``fill_value`` for the last word of a text."""
        shifted = np.roll(word_values, -1)
        shifted[self.offsets[1:][self.counts > 0] - 1] = fill_value
        return shifted

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return self.spread(pc.utf8_length(self.distinct))

    def symbols(self) -> np.ndarray:
        """Count the characters in each word that match :data:`SYMBOL_PATTERN`."""
        return self.spread(pc.count_substring_regex(self.distinct, SYMBOL_PATTERN))

    def match(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that match an RE2 pattern."""
        return self.spread(pc.match_substring_regex(self.distinct, pattern))

    def in_capitals(self) -> np.ndarray:
        """Return a mask of the words that contain letters, all of them uppercase."""
        return self.spread(pc.utf8_is_upper(self.distinct))

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that repeat the preceding word."""
        return self.codes == self.previous(self.codes, -1)

    def in_text_keys(self) -> np.ndarray:
        """Return an integer key for each word that identifies its (text, distinct word) pair."""
        return self.owners * len(self.distinct) + self.codes

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of length ``size`` that occurs more than once in its text.

        N-grams are extended one word at a time and pruned once unique. They are compared exactly rather than by hash.
        """
        starts = np.flatnonzero(
            np.arange(len(self.codes)) + size <= self.offsets[1:][self.owners]
        )
        ngram_ids = self.owners[starts]
        for shift in range(size):
            ngram_ids = factorize_keys(
                ngram_ids * len(self.distinct) + self.codes[starts + shift]
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(self.codes), bool)
        for shift in range(size):
            is_covered[starts + shift] = True
        return is_covered
