"""Heuristic labelling functions for text quality, and a label model that learns their accuracy without ground truth.

The model follows Dawid and Skene (1979): given a document's latent class, each labelling function that votes has
its own class-conditional accuracy. Agreement between overlapping functions identifies those accuracies, and
expectation-maximisation (EM) estimates them from vote pattern counts alone.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.fitting import sigmoid
from tillwatch.llm.words import (
    PLAIN_WORD_PATTERN,
    SENTENCE_END_PATTERN,
    Words,
    factorize_keys,
    duplicate_mask,
)

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class LabellingFunction:
    """Labels texts by thresholding a defect metric. Abstains between the thresholds and below ``min_words`` words."""

    name: str
    fault: Callable[[Words], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int

    def vote(self, words: Words) -> np.ndarray:
        """Return :data:`GOOD`, :data:`BAD` or :data:`ABSTAIN` for each text."""
        scores = self.fault(words)
        votes = np.select(
            [scores < self.good_below, scores > self.bad_above], [GOOD, BAD], ABSTAIN
        )
        return np.where(words.counts >= self.min_words, votes, ABSTAIN)


def _top_word_ratio(words: Words) -> np.ndarray:
    ids = factorize_keys(words.in_text_keys())
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, words.owners, np.bincount(ids)[ids])
    return max_counts / np.maximum(words.counts, 1)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda words: words.mean(words.symbols()), 0.05, 0.1, 5
    ),
    LabellingFunction(
        "odd words",
        lambda words: 1 - words.mean(words.match(PLAIN_WORD_PATTERN)),
        0.2,
        0.4,
        8,
    ),
    LabellingFunction(
        "capitals", lambda words: words.mean(words.in_capitals()), 0.2, 0.5, 5
    ),
    LabellingFunction(
        "runs of marks",
        lambda words: words.mean(words.match(r"[^\pL\pM\pN]{2}")),
        0.1,
        0.3,
        5,
    ),
    LabellingFunction(
        "stutter", lambda words: words.mean(words.stutters()), 0.1, 0.3, 8
    ),
    LabellingFunction(
        "small vocabulary",
        lambda words: words.mean(duplicate_mask(words.in_text_keys())),
        0.6,
        0.8,
        20,
    ),
    LabellingFunction(
        "repeated phrases",
        lambda words: words.mean(words.in_repeated_window(5)),
        0.2,
        0.6,
        20,
    ),
    LabellingFunction("one word dominates", _top_word_ratio, 0.2, 0.3, 20),
    LabellingFunction(
        "no function words",
        lambda words: 1 - words.mean(words.match(r"^\p{Ll}{1,3}$")),
        0.9,
        0.97,
        30,
    ),
    LabellingFunction(
        "no sentences",
        lambda words: 1 - words.mean(words.match(SENTENCE_END_PATTERN)),
        0.97,
        0.99,
        50,
    ),
)


def apply_labelling_functions(
    words: Words, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.vote(words) for lf in labelling_functions]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> "LabelModel":
        """Fit the model with EM from distinct vote patterns and their document counts.

        Only some functions detect any given defect, so a document is initialized as bad if at least two vote bad.
        """
        p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(max_iterations):
            model = cls._most_likely(votes, counts * p_good, counts * (1 - p_good))
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good document for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. Pseudocounts of two successes in three trials keep each estimate away from 0 and 1."""

        def estimate_accuracy(doc_counts: np.ndarray, label: int) -> np.ndarray:
            return (doc_counts @ (votes == label) + 2) / (
                doc_counts @ (votes != ABSTAIN) + 3
            )

        return cls(
            (good_counts.sum() + 2) / (good_counts.sum() + bad_counts.sum() + 3),
            estimate_accuracy(good_counts, GOOD),
            estimate_accuracy(bad_counts, BAD),
        )
