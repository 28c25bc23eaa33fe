"""Text scoring with a class-based bigram model, based on Brown et al. (1992).

A token's probability is P(class | previous token's class) * P(token | class). Tokens are the ASCII-lowercased words
of a text, followed by one end token.

Classes are learned by exchange clustering (:mod:`tillwatch.llm.exchange`). Words too rare to cluster individually
are grouped by suffix, which also gives unseen words a class.

Counts are kept for every word. Those of the most frequent words are broadcast, so most tokens are scored without
a shuffle; the remaining tokens are joined with the full count table, which is never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    right,
    zeroifnull,
)

from tillwatch.llm.batches import (
    make_arrow_udf,
    to_struct_array,
    releasing_memory,
    slice_by_bytes,
    small_batches,
)
from tillwatch.llm.exchange import (
    END_UNIT,
    BIGRAM_COUNTS_SCHEMA,
    cluster,
    aggregate_neighbours,
    tally_bigrams,
)
from tillwatch.llm.frames import select_texts
from tillwatch.llm.words import Words, to_list_array, lengths_to_offsets, segment_sums
from tillwatch.sources.scratch import materialize, short_lived

_SUFFIX_LENGTH = 3

# Absolute discount, subtracted from each word's count and reserved for the unseen words of its class.
_DISCOUNT = 0.5

# Pseudo-count for an unseen word. It spreads the reserved mass over as many words as its class has seen.
_UNSEEN_COUNT = _DISCOUNT

# Prior weight, in tokens, for smoothing a class's transitions towards the unigram class frequencies.
_TRANSITION_PRIOR = 500.0


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and clustering settings. No setting excludes a word or a document.

    Words seen at least ``min_count`` times are clustered individually, up to the ``solo_words`` most frequent. The
    others are grouped by the ``endings`` most common suffixes, with one fallback group. ``broadcast_words`` only
    controls which counts are looked up without a join.
    """

    classes: int = 64
    rounds: int = 6
    min_count: int = 20
    solo_words: int = 30_000
    endings: int = 2_000
    broadcast_words: int = 200_000

    def __post_init__(self) -> None:
        if self.classes < 2 or self.solo_words > self.broadcast_words:
            raise ValueError(
                "A model needs two classes, and the words clustered one by one must all be broadcast."
            )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts. The first ``solo`` words and the suffixes in ``endings`` are units."""

    words: pa.Array
    counts: np.ndarray
    solo: int
    endings: pa.Array

    @property
    def units(self) -> int:
        """The number of units: the end token, the individual words, the suffix groups, and one fallback group."""
        return 1 + self.solo + len(self.endings) + 1

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 if the word is not among the most frequent."""
        word_ids = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(words.distinct, -_SUFFIX_LENGTH)
        suffix_ids = (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )
        units = 1 + np.where(
            word_ids < self.solo, word_ids, self.solo + suffix_ids
        ).astype(np.int64)
        return units[words.codes], np.append(self.counts, 0)[word_ids][words.codes]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``word_counts`` has ``(word, count)`` per training word; arrays are indexed by unit or class."""

    word_counts: DataFrame
    vocabulary: Vocabulary
    unit_classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_bigrams.sum())

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return int(self.class_words.sum()) + (self.train_tokens > 0)

    def log_steps(self) -> np.ndarray:
        """Return, per class pair, the log10 probability of transitioning and emitting a token of discounted count 1.

        Each word class gets a pseudo-count of one unseen token, so that even an empty class can emit.
        """
        class_totals = self.class_bigrams.sum(axis=1)
        frequencies = (class_totals + 1) / (class_totals + 1).sum()
        transitions = (self.class_bigrams + _TRANSITION_PRIOR * frequencies) / (
            class_totals[:, None] + _TRANSITION_PRIOR
        )
        return np.log10(transitions / np.concatenate([[1], class_totals[1:] + 1]))


def fit_language_model(
    docs: DataFrame, recipe: LanguageModelConfig = LanguageModelConfig()
) -> ClassModel:
    """Count all words and bigrams, then cluster. Rows are not deduplicated, and null text is treated as empty."""
    texts = select_texts(docs).select("text")

    @releasing_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _split(batches):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    with small_batches(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    vocabulary, words_per_unit = _build_vocabulary(word_counts, recipe)

    @releasing_memory
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            _append_end_tokens(vocabulary.look_up(words)[0], words)
            for words in _split(batches)
        )
        return tally_bigrams(streams, vocabulary.units)

    with short_lived(), small_batches(docs.sparkSession):
        neighbours = aggregate_neighbours(
            texts.mapInArrow(count_bigrams, BIGRAM_COUNTS_SCHEMA), vocabulary.units
        )
        unit_classes, class_bigrams = cluster(
            neighbours, vocabulary.units, recipe.classes, recipe.rounds
        )
    words_per_class = np.bincount(unit_classes, words_per_unit, recipe.classes)
    return ClassModel(
        word_counts, vocabulary, unit_classes, class_bigrams, words_per_class
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full text of every row. A null or empty text is scored as just the end token.

    Each output row has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability)
    and ``perplexity``. ``base_score`` is an add-one-smoothed unigram baseline. Rows with null or duplicate ids are
    scored independently. A model trained on an empty corpus still gives finite scores.
    """
    vocabulary = model.vocabulary
    unit_classes = model.unit_classes
    log_probs = model.log_steps()
    end_token_count = model.class_bigrams[0].sum()

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        units, counts = vocabulary.look_up(words)
        classes = unit_classes[_append_end_tokens(units, words)]
        is_frequent = counts > 0
        class_scores = segment_sums(
            log_probs[np.roll(classes, 1), classes],
            lengths_to_offsets(words.counts + 1),
        )
        return to_struct_array(
            n_tokens=words.counts + 1,
            known=words.total(is_frequent) + (end_token_count > 0),
            base=words.total(np.log10(counts + 1)) + np.log10(end_token_count + 1),
            score=class_scores
            + words.total(np.log10(np.where(is_frequent, counts - _DISCOUNT, 1))),
            rare=to_list_array(
                words.distinct.take(words.codes[~is_frequent]),
                lengths_to_offsets(words.total(~is_frequent)),
            ),
        )

    schema = "n_tokens long, known long, base double, score double, rare array<string>"
    sums = make_arrow_udf(score_frequent_words, schema)("text").alias("sums")
    indexed_df = select_texts(docs).select(
        "doc_id", monotonically_increasing_id().alias("row"), sums
    )
    with small_batches(docs.sparkSession):
        partial_scores = materialize(indexed_df.select("doc_id", "row", "sums.*"))

    count = col("count")
    rare_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.word_counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count(count).alias("rare_known"),
            F.sum(log10(count + 1)).alias("rare_base"),
            F.sum(log10(coalesce(count - _DISCOUNT, lit(_UNSEEN_COUNT)))).alias(
                "rare_score"
            ),
        )
    )
    num_known, baseline, score = (
        col(name) + zeroifnull(f"rare_{name}") for name in ("known", "base", "score")
    )
    log_total = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        num_known.alias("n_known"),
        (baseline - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _build_vocabulary(
    word_counts: DataFrame, recipe: LanguageModelConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the number of distinct words in each of its units."""
    top_words = (
        word_counts.orderBy(desc("count"), "word")
        .limit(recipe.broadcast_words)
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    num_word_units = int((counts[: recipe.solo_words] >= recipe.min_count).sum())
    rare_words = word_counts
    if num_word_units:
        cutoff_count = int(counts[num_word_units - 1])
        cutoff_word = words[num_word_units - 1].as_py()
        rare_words = rare_words.filter(
            (col("count") < cutoff_count)
            | ((col("count") == cutoff_count) & (col("word") > cutoff_word))
        )
    by_suffix = rare_words.groupBy(right("word", lit(_SUFFIX_LENGTH)).alias("ending"))
    suffixes = (
        by_suffix.agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .filter(col("count") >= recipe.min_count)
        .orderBy(desc("count"), "ending")
        .limit(recipe.endings)
        .toArrow()
    )
    words_per_suffix = suffixes["words"].to_numpy()
    words_per_unit = np.concatenate(
        [
            [0],
            np.ones(num_word_units),
            words_per_suffix,
            [word_counts.count() - num_word_units - words_per_suffix.sum()],
        ]
    )
    return (
        Vocabulary(words, counts, num_word_units, suffixes["ending"].combine_chunks()),
        words_per_unit,
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words.of(pc.ascii_lower(texts))
        for batch in batches
        for texts in slice_by_bytes(batch["text"])
    )


def _append_end_tokens(units: np.ndarray, words: Words) -> np.ndarray:
    """Insert the end token after each text in a flat array of units."""
    return np.insert(units, words.offsets[1:], END_UNIT)
