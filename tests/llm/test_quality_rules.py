"""Test the basic quality counts against a Python reference, and the CRF line labeller against brute force."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    make_junk_text,
    prose,
    collect_sorted_tuples,
    split_words,
)
from tillwatch.llm.chain_crf import ChainCrf
from tillwatch.llm.quality_rules import (
    apply_quality_rules,
    fit_line_labeller,
    build_line_examples,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOTICE = "Copyright the owners, all rights reserved"


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_counts_match_reference_and_untrained_crf_keeps_documents_passing_base_rules(
    spark, no_docs
):
    text_at_repeat_threshold = "a b c d e x a b c d e " + " ".join(
        f"w{index}" for index in range(39)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, make_junk_text(seed)) for seed in range(20, 24)),
        (30, text_at_repeat_threshold),
        (31, "a " * 6),
    ]
    crf = fit_line_labeller(
        build_line_examples(
            no_docs, spark.createDataFrame([], "doc_id long, quality int")
        )
    )
    result_df = apply_quality_rules(create_documents_df(spark, rows), crf)
    expected = [
        (doc_id, *expected_counts(text), not expected_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "kept"
    ) == sort_rows(expected)
    assert apply_quality_rules(no_docs, crf).collect() == []


def test_trained_crf_detects_boilerplate_and_junk_in_unseen_documents(spark):
    def make_text(seed: int) -> str:
        if seed % 5 == 0:
            return "\n".join(
                make_junk_text(seed + 4 * line_number, 40) for line_number in range(3)
            )
        return prose(seed) + (f"\n\n{NOTICE}" if seed % 2 else "")

    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *((seed, make_text(seed)) for seed in range(100, 400))]
    )
    labels = [(seed, int(seed % 5 > 0)) for seed in range(100, 400)] + [
        (5, 1),
        (3, 0),
        (12, None),
        (None, 1),
    ]
    crf = fit_line_labeller(
        build_line_examples(
            docs, spark.createDataFrame(labels, "doc_id long, quality int"), 200
        )
    )

    result_df = apply_quality_rules(
        create_documents_df(
            spark, [(seed, make_text(seed)) for seed in range(1_000, 1_100)]
        ),
        crf,
    )
    for seed, is_kept, content_lines in collect_sorted_tuples(
        result_df, "doc_id", "kept", "content_lines"
    ):
        assert is_kept == (seed % 5 > 0)
        assert NOTICE not in [
            make_text(seed).split("\n")[line_number] for line_number in content_lines
        ]


def test_frequent_line_is_boilerplate_regardless_of_length(spark):
    long_notice = " ".join([NOTICE] * 50)
    docs = create_documents_df(
        spark,
        [
            (seed, " ".join(split_words(prose(seed))) + f"\n{long_notice}")
            for seed in range(5)
        ],
    )
    labels_df = spark.createDataFrame(
        [(seed, 1) for seed in range(5)], "doc_id long, quality int"
    )
    assert (
        collect_sorted_tuples(build_line_examples(docs, labels_df), "is_content")
        == [([True, False],)] * 5
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=6), 2 * rng.normal(size=(2, 2)))
    offsets = np.cumsum([0, 1, 0, 7, 2, 5, 6])
    features = rng.integers(0, 6, (offsets[-1], 2))
    emissions = crf.weights[features].sum(axis=1)
    best_labels = []
    log_partition = 0.0
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(product([0, 1], repeat=end - start)), int)
        scores = np.exp(
            paths @ emissions[start:end]
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels += paths[scores.argmax()].tolist()
        marginals += (scores @ paths / scores.sum()).tolist()
        log_partition += np.log(scores.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            scores[:, None] / scores.sum(),
        )
    assert crf.decode(features, offsets).tolist() == best_labels
    for actual, expected in zip(
        crf.expectations(features, offsets),
        (log_partition, marginals, transition_counts),
    ):
        assert actual == pytest.approx(expected)
