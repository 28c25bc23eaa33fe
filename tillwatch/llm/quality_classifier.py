"""A weakly supervised quality classifier that needs no ground-truth labels.

Heuristic labelling functions vote on every document, and a label model (:mod:`tillwatch.llm.weak_labels`) learns
their weights from the vote patterns of the whole corpus. Its posterior probabilities are the soft targets for a
logistic regression on hashed features. That classifier uses words and word shapes rather than votes, so it can also
score documents on which the labelling functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from tillwatch.llm.batches import make_arrow_udf, to_struct_array
from tillwatch.llm.fitting import log_loss, minimize, sigmoid
from tillwatch.llm.frames import select_texts, training_sample, sanitize_text
from tillwatch.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
)
from tillwatch.llm.words import (
    Words,
    to_list_array,
    hash_buckets,
    lengths_to_offsets,
    segment_sums,
    duplicate_mask,
    hash_strings,
)

THRESHOLD = 0.5
SAMPLE_SIZE = 5_000

_HASH_BITS = 18
_L2_PENALTY = 0.05

# A word shape collapses each run of lowercase letters, uppercase letters or digits into one character.
_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\pN+": "0",
}


@dataclass(frozen=True)
class QualityModel:
    """Weights for the hashed features, and the label model that produced the training targets."""

    weights: np.ndarray
    bias: float
    teacher: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            logits = self.bias + words.mean(
                sum(self.weights[buckets] for buckets in _hash_features(words))
            )
            return pa.array(np.where(words.counts > 0, sigmoid(logits), 0.0))

        return make_arrow_udf(score_batch, "double")(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on at most ``sample_size`` of them.

    Apart from the sample, only vote pattern counts are collected to the driver: at most ``3 ** n`` rows for ``n``
    labelling functions. A model fitted on empty input accepts every text that has at least one word.
    """
    texts_df = select_texts(docs)
    label_model = LabelModel.fit(*_count_vote_patterns(texts_df, labelling_functions))

    def featurize(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        feature_keys = np.concatenate(
            [words.owners << _HASH_BITS | buckets for buckets in _hash_features(words)]
        )
        feature_keys, counts = np.unique(feature_keys, return_counts=True)
        doc_indices, buckets = np.divmod(feature_keys, 1 << _HASH_BITS)
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        return to_struct_array(
            target=label_model.posterior(
                apply_labelling_functions(words, labelling_functions)
            ),
            buckets=to_list_array(buckets.astype(np.int32), offsets),
            shares=to_list_array(
                (counts / words.counts[doc_indices]).astype(np.float32), offsets
            ),
        )

    featurize_udf = make_arrow_udf(
        featurize, "target double, buckets array<int>, shares array<float>"
    )
    examples_df = (
        training_sample(texts_df, sample_size)
        .select(featurize_udf("text").alias("example"))
        .select("example.*")
    )
    weights = _fit_scorer(examples_df.filter(size("buckets") > 0).toArrow())
    return QualityModel(weights[:-1], float(weights[-1]), label_model)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, kept)`` for every row without a shuffle, where ``kept`` is ``score >= threshold``.

    Long texts are not truncated. A null or empty text scores 0. Null and duplicate ids pass through.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _count_vote_patterns(
    texts_df: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in apply_labelling_functions(
                    Words.of(texts), labelling_functions
                )
            ],
            pa.binary(),
        )

    votes_df = texts_df.select(
        make_arrow_udf(compute_votes, "binary")("text").alias("votes")
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.frombuffer(
        b"".join(votes for votes, _ in pattern_counts), np.int8
    ).reshape(-1, len(labelling_functions))
    return votes, np.array([count for _, count in pattern_counts], float)


def _hash_features(words: Words) -> list[np.ndarray]:
    """Return each word's hash buckets for its lowercase form, shape, shape bigram and repetition features."""
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[words.spread(shapes.indices)]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    return [
        hash_buckets(_HASH_BITS, word_hashes),
        hash_buckets(
            _HASH_BITS, shape_hashes, np.digitize(words.lengths(), [4, 8, 16])
        ),
        hash_buckets(
            _HASH_BITS, shape_hashes, words.previous(shape_hashes, 0), words.stutters()
        ),
        hash_buckets(
            _HASH_BITS,
            duplicate_mask(words.in_text_keys()),
            words.in_repeated_window(3),
            words.stutters(),
        ),
    ]


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit an L2-regularized logistic regression on sparse rows. The last weight is the bias."""
    targets = examples["target"].to_numpy()
    row_lengths = pc.list_value_length(examples["buckets"]).to_numpy()
    buckets, frequencies = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("buckets", "shares")
    )
    offsets = lengths_to_offsets(row_lengths)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = weights[-1] + segment_sums(weights[buckets] * frequencies, offsets)
        errors = sigmoid(logits) - targets
        gradient = np.append(
            np.bincount(
                buckets, np.repeat(errors, row_lengths) * frequencies, 1 << _HASH_BITS
            ),
            errors.sum(),
        )
        return (
            log_loss(logits, targets).sum() + _L2_PENALTY * (weights @ weights) / 2,
            gradient + _L2_PENALTY * weights,
        )

    return minimize(objective, np.zeros((1 << _HASH_BITS) + 1), tolerance=1e-4)
