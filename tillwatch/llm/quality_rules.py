"""Quality rules: count-based filters that reject a document outright, and line labelling for the rest.

A conditional random field (CRF) labels each line as content or boilerplate, based on its own features and the
labels of adjacent lines. A document is kept if a large enough fraction of its words is in content lines.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    split,
    transform,
    xxhash64,
)

from tillwatch.llm.batches import make_arrow_udf, to_struct_array
from tillwatch.llm.chain_crf import ChainCrf
from tillwatch.llm.frames import (
    join_labels,
    select_texts,
    training_sample,
    sanitize_text,
)
from tillwatch.llm.words import (
    PLAIN_WORD_PATTERN,
    SENTENCE_END_PATTERN,
    Words,
    to_list_array,
    factorize_keys,
    lengths_to_offsets,
    segment_sums,
    duplicate_mask,
)
from tillwatch.operators.keyed import lookup_join
from tillwatch.sources.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
SAMPLE_SIZE = 3_000

# Phrases typical of notices and page boilerplate.
_NOTICE_PATTERN = r"(?i)©|copyright|rights reserved|licen[cs]e|cookie|privacy policy|terms of|subscribe|sign (in|up)|click here"

# Bin edges that discretize each line metric into a categorical feature.
_FEATURE_BIN_EDGES = {
    "words": (3, 6, 12, 25, 50),
    "share_of_text": (0.02, 0.1, 0.3, 0.6),
    "symbols": (0.01, 0.1, 0.4),
    "capitals": (0.2, 0.6),
    "plain": (0.5, 0.8, 0.95),
    "stutter": (0.1, 0.4),
    "repeated": (0.2, 0.8),
    "ends_sentence": (1,),
    "duplicate": (1,),
    "first": (1,),
    "last": (1,),
    "notice": (1,),
}
_FEATURE_OFFSETS = lengths_to_offsets(
    [len(edges) + 1 for edges in _FEATURE_BIN_EDGES.values()]
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(
    docs: DataFrame, crf: ChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Evaluate the quality rules on the full text of every row, without a shuffle.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and their symbols. ``n_dup_lines``
    counts lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts words in 5-grams
    that occur more than once in the text. ``base_failed`` is true if there are fewer than ten words or more than 20%
    are in such 5-grams. ``kept`` is true if those checks pass and ``content_share`` meets the minimum.
    ``content_lines`` holds the zero-based indices of the content lines; label ties resolve to content.

    A null or empty text has no words and fails. Null and duplicate ids pass through.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        lines = _Lines.of(texts)
        words = lines.by_text
        is_content = crf.decode(lines.features(), lines.offsets)
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.total(words.lengths()),
            n_symbols=words.total(lines.symbols),
            n_dup_lines=segment_sums(lines.duplicate, lines.offsets),
            n_repeat_words=words.total(lines.repeated),
            content_share=words.mean(is_content[lines.by_line.owners]),
            content_lines=to_list_array(
                lines.numbers[is_content],
                lengths_to_offsets(segment_sums(is_content, lines.offsets)),
            ),
        )

    schema = f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, content_share double, content_lines array<int>"
    metrics_df = select_texts(docs).select(
        "doc_id", make_arrow_udf(compute_metrics, schema)("text").alias("found")
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    passes_rules = ~base_failed & (col("content_share") >= min_content_share)
    return metrics_df.select("doc_id", "found.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "content_share",
        "content_lines",
    )


def build_line_examples(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    doc_freq_threshold: float = 0.002,
) -> DataFrame:
    """Return ``(text, is_content)`` with per-line labels for at most ``sample_size`` documents labelled for ``quality``.

    Line-level labels are rarely available, so they are inferred. Every line of a low-quality document is boilerplate.
    So is a line of any length that occurs in at least ``doc_freq_threshold`` of all documents, with a minimum of three.
    """
    texts_df = select_texts(docs)
    lines = split("text", "\n")
    line_hashes = explode(
        array_distinct(transform(lines, lambda line: xxhash64(line)))
    ).alias("line")
    min_doc_count = max(3, doc_freq_threshold * texts_df.count())
    frequent_lines_df = (
        texts_df.select(line_hashes)
        .groupBy("line")
        .count()
        .filter(col("count") >= min_doc_count)
    )

    # Many rows may share a sampled id, so cap the joined rows as well as the labels.
    sample_df = training_sample(
        join_labels(docs, labels, "quality", sample_size), sample_size
    )
    sample_df = materialize(
        sample_df.groupBy(xxhash64("text").alias("key"), "text").agg(
            bool_and("label").alias("good")
        )
    )
    matched_df = lookup_join(
        sample_df.select("key", line_hashes), frequent_lines_df, "line", "left_semi"
    )
    boilerplate_df = matched_df.groupBy("key").agg(collect_set("line").alias("stock"))
    is_content = transform(
        lines,
        lambda line: col("good")
        & ~coalesce(array_contains("stock", xxhash64(line)), lit(False)),
    )
    return sample_df.join(boilerplate_df, "key", "left").select(
        "text", is_content.alias("is_content")
    )


def fit_line_labeller(examples_df: DataFrame) -> ChainCrf:
    """Fit the CRF on a bounded set of ``(text, is_content)`` rows, collecting line features and labels but no text.

    With no examples, the model labels every line as content.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        lines = _Lines.of(texts)
        features = to_list_array(
            lines.features().ravel().astype(np.int16),
            lines.offsets * len(_FEATURE_BIN_EDGES),
        )
        return to_struct_array(
            features=features, numbers=to_list_array(lines.numbers, lines.offsets)
        )

    line_features = make_arrow_udf(
        featurize, "features array<smallint>, numbers array<int>"
    )(sanitize_text())
    sequences_df = examples_df.select(
        xxhash64("text").alias("order"), "is_content", line_features.alias("lines")
    ).select(
        "order",
        "lines.features",
        transform("lines.numbers", lambda index: col("is_content")[index]).alias(
            "labels"
        ),
    )
    table = sequences_df.toArrow().sort_by("order")
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(_FEATURE_BIN_EDGES))
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["labels"]).to_numpy())
    return ChainCrf.fit(
        features,
        pc.list_flatten(table["labels"]).to_numpy(),
        offsets,
        _FEATURE_OFFSETS[-1],
    )


@dataclass(frozen=True)
class _Lines:
    """Lines that contain a word, with their original line numbers. The lines of text ``i`` start at ``offsets[i]``."""

    strings: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    by_line: Words
    by_text: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        line_lists = pc.split_pattern(texts, "\n")
        text_offsets = line_lists.offsets.to_numpy()
        lines = line_lists.flatten()
        words = Words.of(lines)
        has_words = words.counts > 0
        line_numbers = np.arange(len(lines), dtype=np.int32) - np.repeat(
            text_offsets[:-1], np.diff(text_offsets)
        )
        by_line = Words(
            words.distinct, words.codes, lengths_to_offsets(words.counts[has_words])
        )
        by_text = Words(words.distinct, words.codes, words.offsets[text_offsets])
        return cls(
            lines.filter(has_words),
            line_numbers[has_words],
            lengths_to_offsets(segment_sums(has_words, text_offsets)),
            by_line,
            by_text,
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def duplicate(self) -> np.ndarray:
        return duplicate_mask(
            self.owners * len(self.strings) + factorize_keys(self.strings)
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.by_text.symbols()

    @cached_property
    def repeated(self) -> np.ndarray:
        return self.by_text.in_repeated_window(REPEAT_WINDOW)

    def features(self) -> np.ndarray:
        words = self.by_line
        line_indices = np.arange(len(self.strings))
        last_words = words.distinct.take(words.codes[words.offsets[1:] - 1])
        metrics = {
            "words": words.counts,
            "share_of_text": words.counts / self.by_text.counts[self.owners],
            "symbols": words.mean(self.symbols),
            "capitals": words.mean(words.in_capitals()),
            "plain": words.mean(words.match(PLAIN_WORD_PATTERN)),
            "stutter": words.mean(words.stutters()),
            "repeated": words.mean(self.repeated),
            "ends_sentence": pc.match_substring_regex(last_words, SENTENCE_END_PATTERN),
            "duplicate": self.duplicate,
            "first": line_indices == self.offsets[self.owners],
            "last": line_indices == self.offsets[self.owners + 1] - 1,
            "notice": pc.match_substring_regex(self.strings, _NOTICE_PATTERN),
        }
        bin_indices = [
            np.digitize(np.asarray(metrics[name], float), edges)
            for name, edges in _FEATURE_BIN_EDGES.items()
        ]
        return np.column_stack(bin_indices) + _FEATURE_OFFSETS[:-1]
