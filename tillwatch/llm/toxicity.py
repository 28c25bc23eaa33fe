"""Toxicity scoring with a weighted lexicon.

Texts are normalized (see :mod:`tillwatch.llm.folding`) and searched for all terms in one Aho-Corasick pass.
Matches contained in a longer match are ignored, which also lets zero-weight exception phrases suppress the terms
inside them. The total weight is divided by the text length, and a logistic function maps that density to a score.

A lexicon can be written by hand or learned from labelled documents.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    least,
    left,
    length,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.batches import make_arrow_udf, broadcast_factory, slice_by_bytes
from tillwatch.llm.fitting import log_loss, minimize, sigmoid
from tillwatch.llm.folding import (
    normalize_text,
    normalize_phrases,
    normalize_with_ambiguity,
    matches_phrase,
    to_search_key,
)
from tillwatch.llm.frames import sanitize_text
from tillwatch.llm.words import Words, hash_buckets, duplicate_mask, hash_strings
from tillwatch.sources.scratch import materialize, short_lived
from tillwatch.sources.tables import create_local_dataframe

THRESHOLD = 0.7
SAMPLE_SIZE = 500_000

# Common English phrases in which an otherwise abusive word is benign.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Added to every word count so that a single borderline term does not flag a short text as toxic.
_SMOOTHING_WORDS = 100

_STEM_LENGTHS = range(5, 9)
_MIN_WEIGHT = 0.4

# Log-likelihood ratio thresholds, corresponding to p-values of about 2e-5 and 1e-6.
_WORD_SIGNIFICANCE = 9.0
_STEM_SIGNIFICANCE = 12.0

# Minimum number of non-toxic contexts for a word that matches a stem to become an exception.
_MIN_BENIGN_CONTEXTS = 3


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the coefficients that map the square root of density to log-odds.

    A term is a word or a phrase. A term ending in ``*`` is a stem and matches any word with that prefix.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    slope: float = 60.0
    intercept: float = -5.0

    def density(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the total weight of a text's matches divided by its smoothed word count."""
        get_matcher = broadcast_factory(spark, self._matcher)
        return make_arrow_udf(lambda texts: get_matcher()(texts), "double")(
            sanitize_text(text)
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a text's toxicity score, from 0 to 1."""
        return 1 / (
            1 + exp(-(self.intercept + self.slope * sqrt(self.density(spark, text))))
        )

    def _matcher(self) -> Callable[[pa.Array], pa.Array]:
        weights = {**self.terms, **dict.fromkeys(self.exceptions, 0.0)}
        patterns = {
            f" {normalized}{'' if term.endswith('*') else ' '}": weight
            for (term, weight), normalized in zip(
                weights.items(), normalize_phrases(list(weights))
            )
            if normalized
        }
        patterns_by_key: dict[str, dict[str, float]] = {}
        for pattern, weight in patterns.items():
            patterns_by_key.setdefault(to_search_key(pattern), {})[pattern] = weight
        automaton = ahocorasick.Automaton()
        for key, candidates in patterns_by_key.items():
            automaton.add_word(key, (len(key), candidates))
        automaton.make_automaton()

        def find_matches(text: str) -> Iterator[tuple[int, int, float]]:
            for end, (size, candidates) in (
                automaton.iter(to_search_key(text)) if patterns else ()
            ):
                span = text[end + 1 - size : end + 1]
                if span in candidates:
                    yield end, size, candidates[span]
                elif matched_weights := [
                    weight
                    for pattern, weight in candidates.items()
                    if matches_phrase(span, pattern)
                ]:
                    yield end, size, max(matched_weights)

        def sum_match_weights(normalized: str) -> float:
            matches = sorted(
                (end - size, -size, end, weight)
                for end, size, weight in find_matches(f" {normalized} ")
            )
            total, max_end = 0.0, -1
            for _, _, end, weight in matches:
                if end > max_end:
                    total, max_end = total + weight, end
            return total

        def compute_density(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            totals = np.array(
                [
                    sum_match_weights(normalized)
                    for normalized in normalize_with_ambiguity(words).to_pylist()
                ]
            )
            return pa.array(totals / (words.counts + _SMOOTHING_WORDS))

        return compute_density


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, without a shuffle.

    ``predicted`` is 1 when the score is at least ``threshold``. Texts are searched in full. A null or empty text gets
    the lowest score, like any text with no matches. Null and duplicate ids are preserved.
    """
    scored = docs.select("doc_id", lexicon.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(lexicon.score(docs.sparkSession) < threshold)


@short_lived()
def learn_lexicon(
    examples: DataFrame, known: Lexicon = Lexicon({}), max_terms: int = 100_000
) -> Lexicon:
    """Extend ``known`` with toxic words and stems learned from ``(text, label)`` rows, then calibrate its scores.

    All examples are used. A term's weight measures its association with the toxic class, from 0 for a neutral word
    to 1. Benign words that start with a toxic stem become exceptions. ``max_terms`` caps the learned terms and
    exceptions to broadcast, keeping those with the strongest evidence. Nothing is added if either class is missing.
    """
    examples = materialize(
        examples.select(sanitize_text().alias("text"), "label"), compression="zstd"
    )
    context_counts = materialize(_count_word_contexts(examples))
    toxic_total, clean_total = context_counts.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return known
    toxic_prior = toxic_total / (toxic_total + clean_total)
    terms = (
        _select_toxic_terms(context_counts, toxic_prior)
        .orderBy(desc("significance"), "term")
        .limit(max_terms)
    )
    learned_terms = {row.term: round(row.weight, 4) for row in terms.collect()}
    benign_words = (
        _find_benign_stem_matches(context_counts, toxic_prior, learned_terms)
        .orderBy(desc("clean"), "term")
        .limit(max_terms)
    )
    exceptions = (
        *known.exceptions,
        *(row.term for row in benign_words.collect() if row.term not in known.terms),
    )
    return _calibrate_lexicon(
        replace(known, terms=learned_terms | dict(known.terms), exceptions=exceptions),
        examples,
    )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Return ``(term, toxic, clean)``: each normalized word's number of distinct (previous, next) contexts per class.

    Counting contexts rather than occurrences stops duplicates of one toxic document from inflating its words' weights.
    Each task shuffles a context only once, and the shuffle key includes the context to avoid skew on common words.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                for texts in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    words = Words.of(normalize_text(Words.of(texts)))
                    hashes = hash_strings(words.distinct)[words.codes]
                    contexts = hash_buckets(
                        64,
                        words.previous(hashes, 0),
                        hashes,
                        words.following(hashes, 0),
                    )
                    unique_indices = np.flatnonzero(~duplicate_mask(contexts))
                    # Shuffle data compresses better when rows for the same word are adjacent.
                    unique_indices = unique_indices[
                        np.argsort(words.codes[unique_indices])
                    ]
                    terms = words.distinct.take(words.codes[unique_indices])
                    labels = np.full(len(unique_indices), label)
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "label": labels,
                            "context": contexts[unique_indices],
                        }
                    )

    contexts = examples.mapInArrow(
        extract_contexts, "term string, label boolean, context long"
    ).distinct()
    return contexts.groupBy("term").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )


def _select_toxic_terms(context_counts: DataFrame, toxic_prior: float) -> DataFrame:
    """Select words significantly associated with the toxic class, plus significant stems of the remaining words."""
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / ((toxic + clean) * prior))
        ).otherwise(0)

    def meets_thresholds(min_significance: float) -> Column:
        return (col("weight") >= _MIN_WEIGHT) & (
            col("significance") >= min_significance
        )

    score_columns = {
        "weight": _term_weight(toxic_prior),
        "significance": log_likelihood_term(toxic, toxic_prior)
        + log_likelihood_term(clean, 1 - toxic_prior),
    }
    words = context_counts.withColumns(score_columns)
    stems = (
        words.filter(~meets_thresholds(_WORD_SIGNIFICANCE))
        .select(explode(_candidate_stems()).alias("term"), toxic, clean)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumns(score_columns)
    )
    return words.filter(meets_thresholds(_WORD_SIGNIFICANCE)).unionByName(
        stems.filter(meets_thresholds(_STEM_SIGNIFICANCE))
    )


def _find_benign_stem_matches(
    context_counts: DataFrame, toxic_prior: float, terms: Iterable[str]
) -> DataFrame:
    """Return words that match a stem in ``terms`` but are not themselves associated with the toxic class."""
    benign_words = context_counts.filter(
        (col("clean") >= _MIN_BENIGN_CONTEXTS)
        & (_term_weight(toxic_prior) < _MIN_WEIGHT)
    )
    stem_lookup = create_local_dataframe(
        context_counts.sparkSession, zip(terms), StructType.fromDDL("stem string")
    )
    matched = benign_words.withColumn("stem", explode(_candidate_stems())).join(
        broadcast(stem_lookup), "stem", "left_semi"
    )
    return matched.select("term", "clean").distinct()


def _term_weight(toxic_prior: float) -> Column:
    toxic, clean = col("toxic"), col("clean")
    return ((toxic + toxic_prior) / (toxic + clean + 1) - toxic_prior) / (
        1 - toxic_prior
    )


def _candidate_stems() -> Column:
    """Return an array of candidate stems (prefixes followed by ``*``) for the ``term`` column."""
    prefixes = [
        when(length("term") >= size, left("term", lit(size))) for size in _STEM_LENGTHS
    ]
    return array_compact(array(*(concat(prefix, lit("*")) for prefix in prefixes)))


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the slope and intercept to a histogram of the examples, deduplicated so that copies do not bias the fit.

    Class weights are balanced, and the lexicon's current coefficients serve as the prior.
    """
    sqrt_density = F.round(
        least(sqrt(lexicon.density(examples.sparkSession)), lit(1.0)), 3
    )
    distinct_examples = examples.select(
        sqrt_density.alias("root"), "label", xxhash64("text")
    ).distinct()
    bins = distinct_examples.groupBy("root", "label").count().collect()
    sqrt_densities, targets, counts = np.array(sorted(bins), float).T
    sample_weights = (
        counts
        * counts.sum()
        / 2
        / np.bincount(targets.astype(int), counts)[targets.astype(int)]
    )
    prior = np.array([lexicon.slope, lexicon.intercept])
    # Fit the coefficients as multiples of their priors so that both are on the same scale.
    features = np.column_stack([sqrt_densities, np.ones_like(sqrt_densities)]) * prior

    def objective(factors: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ factors
        deviation = factors - 1
        loss = sample_weights @ log_loss(logits, targets) + deviation @ deviation / 2
        return (
            loss,
            features.T @ (sample_weights * (sigmoid(logits) - targets)) + deviation,
        )

    slope, intercept = minimize(objective, np.ones(2)) * prior
    return replace(lexicon, slope=float(slope), intercept=float(intercept))
