"""Test the class-based language model against a Python reference, and its word clustering on a synthetic grammar."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)
from tillwatch.llm import language_model
from tillwatch.llm.batches import SLICE_BYTES
from tillwatch.llm.exchange import (
    BIGRAM_COUNTS_SCHEMA,
    log_likelihood,
    move_gains,
    aggregate_neighbours,
    tally_bigrams,
)
from tillwatch.llm.language_model import (
    ClassModel,
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from tillwatch.llm.words import Words

END_TOKEN = ""
PARTS_OF_SPEECH = [
    [f"{pos_tag}{index}" for index in range(7)] for pos_tag in ("det", "noun", "verb")
]


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def get_word_classes(model: ClassModel, words: list[str]) -> list[int]:
    return model.unit_classes[
        model.vocabulary.look_up(Words.of(pa.array([" ".join(words)])))[0]
    ].tolist()


def generate_sentences(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(pos_words) for _ in range(10) for pos_words in PARTS_OF_SPEECH]


def test_scores_match_reference_for_broadcast_joined_and_unseen_words(spark, odd_docs):
    config = LanguageModelConfig(
        classes=6,
        rounds=2,
        min_count=3,
        solo_words=300,
        endings=10,
        broadcast_words=500,
    )
    model = fit_language_model(odd_docs, config)
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokenize(text))
    bigrams = np.zeros((6, 6))
    for _, text in EDGE_CASE_ROWS:
        classes = get_word_classes(model, tokenize(text))
        np.add.at(bigrams, ([0, *classes], [*classes, 0]), 1)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.class_bigrams.tolist() == bigrams.tolist()

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize(text)
        classes = get_word_classes(model, tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        emissions = sum(
            math.log10(max(counts[word] - 0.5, 0.5)) for word in tokens[:-1]
        )
        score = model.log_steps()[[0, *classes], [*classes, 0]].sum() + emissions
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            float(score),
        )

    rows = [*EDGE_CASE_ROWS, (50, "Never seen before " + prose(9))]
    scored_df = score_texts(create_documents_df(spark, rows), model)
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(compute_expected_row(*row) for row in rows)
    ]


def test_clustering_separates_parts_of_speech_and_scores_depend_on_word_order(spark):
    train_df = create_documents_df(
        spark, [(seed, " ".join(generate_sentences(seed))) for seed in range(500)]
    )
    model = fit_language_model(train_df, LanguageModelConfig(classes=8, min_count=1))
    classes = [set(get_word_classes(model, pos_words)) for pos_words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set.union(*classes))

    words = [word for pos_words in PARTS_OF_SPEECH for word in pos_words]
    counts = dict(model.word_counts.collect())
    for transition_weights in 10 ** model.log_steps():
        known_word_prob = sum(
            transition_weights[class_id] * (counts[word] - 0.5)
            for word, class_id in zip(words, get_word_classes(model, words))
        )
        assert 0.99 < transition_weights[0] + known_word_prob <= 1

    held_out_words = generate_sentences(1_000)
    scored_df = score_texts(
        create_documents_df(
            spark,
            [(1, " ".join(held_out_words)), (2, " ".join(reversed(held_out_words)))],
        ),
        model,
    )
    forward_row, reversed_row = scored_df.orderBy("doc_id").collect()
    assert reversed_row.score < forward_row.base_score < forward_row.score
    assert forward_row.perplexity == pytest.approx(10 ** (-forward_row.score / 31))


def test_tree_aggregation_sums_bigram_counts_across_tasks(spark):
    num_units, rng = 300, np.random.default_rng(1)
    streams = [np.append(rng.integers(1, num_units, 500), 0) for _ in range(5)]
    partial_counts = pa.Table.from_batches(
        [batch for stream in streams for batch in tally_bigrams([stream], num_units)]
    )
    merged_df = aggregate_neighbours(
        spark.createDataFrame(partial_counts, BIGRAM_COUNTS_SCHEMA).repartition(5),
        num_units,
        fan_in=2,
    )
    bigrams = [
        pair
        for stream in streams
        for pair in zip(np.roll(stream, 1).tolist(), stream.tolist())
    ]
    actual = {
        (row.unit, neighbour): count
        for row in merged_df.collect()
        for neighbour, count in zip(row.neighbours, row.counts)
    }
    assert actual == Counter(bigrams) + Counter(
        (second, num_units + first) for first, second in bigrams
    )


def test_bigram_count_batches_stay_under_size_limit():
    num_units, rng = 30_000, np.random.default_rng(1)
    streams = [np.append(rng.integers(1, num_units, 299_999), 0) for _ in range(5)]
    batches = list(tally_bigrams(streams, num_units))
    assert (
        sum(batch["counts"].flatten().to_numpy().sum() for batch in batches)
        == 2 * 5 * 300_000
    )
    assert max(batch.nbytes for batch in batches) < SLICE_BYTES


def test_fit_limits_input_batch_size_and_preserves_session_config(spark, monkeypatch):
    def split_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 2 * SLICE_BYTES:
                raise MemoryError(f"A batch has {batch.nbytes} bytes.")
            yield Words.of(batch["text"])

    monkeypatch.setattr(language_model, "_split", split_with_size_check)
    docs = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 8000) AS text"
    )
    spark_conf = spark.conf
    original_conf = spark_conf.getAll
    assert (
        fit_language_model(docs, LanguageModelConfig(classes=2, rounds=0)).train_tokens
        == 300 * 8_001
    )
    assert spark_conf.getAll == original_conf


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(1)
    stream = rng.integers(0, 9, 400)
    assignment = rng.integers(0, 4, 9)
    prev_units = np.roll(stream, 1)

    def count_class_bigrams(target_class: int) -> np.ndarray:
        classes = np.concatenate([[target_class], assignment[1:]])
        return (
            np.bincount(4 * classes[prev_units] + classes[stream], minlength=16)
            .reshape(4, 4)
            .astype(float)
        )

    successor_counts, predecessor_counts = (
        np.bincount(
            assignment[neighbours[(units == 0) & (neighbours != 0)]], minlength=4
        )
        for units, neighbours in [(prev_units, stream), (stream, prev_units)]
    )
    gains = move_gains(
        count_class_bigrams(2),
        2,
        successor_counts,
        predecessor_counts,
        ((stream == 0) & (prev_units == 0)).sum(),
    )
    log_likelihoods = np.array(
        [log_likelihood(count_class_bigrams(target_class)) for target_class in range(4)]
    )
    assert gains - gains[2] == pytest.approx(log_likelihoods - log_likelihoods[2])


def test_model_trained_on_empty_input_returns_finite_scores(no_docs, odd_docs):
    model = fit_language_model(no_docs, LanguageModelConfig(rounds=1))
    assert score_texts(no_docs, model).collect() == []
    scored_rows = collect_sorted_tuples(
        score_texts(odd_docs, model), "n_known", "base_score", "score"
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        row[:2] == (0, 0.0) and -math.inf < row[2] < 0 for row in scored_rows
    )
