"""Tests that sketches, samples and calibrated probabilities match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import accumulate

from tests.support.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    query_shared_views,
)
from tillwatch.queries.investigation import (
    merchant_card_exposure,
    risk_weighted_review_sample,
)
from tillwatch.queries.monitoring import score_recalibration, scoring_latency_quantiles
from tillwatch.queries.reports import amount_quantiles_by_category


def assert_quantiles(result_df, rows, key_cols, count_col, max_col, **quantiles):
    result_groups = group_rows(collect_rows(result_df), *key_cols)
    input_groups = group_rows(rows, *key_cols)
    assert set(result_groups) == set(input_groups)
    for key, (result_row,) in result_groups.items():
        values = sorted(row["value"] for row in input_groups[key])
        assert (result_row[count_col], result_row[max_col]) == (len(values), values[-1])
        for name, quantile in quantiles.items():
            ranks = range(
                bisect_left(values, result_row[name]) + 1,
                bisect_right(values, result_row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1
                for rank in ranks
            )


def test_amount_quantiles(spark, data_dir):
    result_df = amount_quantiles_by_category(spark, data_dir)
    rows = query_shared_views(data_dir, "SELECT *, amount AS value FROM transactions")
    key_cols = ["mcc", "channel", "is_fraud"]
    assert_quantiles(
        result_df,
        rows,
        key_cols,
        "transactions",
        "max_amount",
        p05=0.05,
        p50=0.5,
        p95=0.95,
        p99=0.99,
    )


def test_latency_quantiles(spark, data_dir):
    latency_sql = """
        SELECT arrived_at::DATE AS arrival_date, model_version, epoch_ms(scored_at - arrived_at) AS value
        FROM transactions JOIN replies USING (txn_id)
        WHERE reply_no = 1 AND scored_at >= arrived_at
    """
    result_df = scoring_latency_quantiles(spark, data_dir)
    rows = query_shared_views(data_dir, latency_sql)
    key_cols = ["arrival_date", "model_version"]
    assert_quantiles(
        result_df,
        rows,
        key_cols,
        "scored",
        "max_ms",
        p50_ms=0.5,
        p95_ms=0.95,
        p99_ms=0.99,
    )


def test_card_exposure(spark, data_dir):
    rows = query_shared_views(data_dir, "FROM transactions")
    result_groups = group_rows(
        collect_rows(merchant_card_exposure(spark, data_dir)),
        "merchant_id",
        "event_date",
    )
    assert set(result_groups) == set(group_rows(rows, "merchant_id", "event_date"))
    by_merchant = group_rows(rows, "merchant_id")
    for (merchant, day), (result_row,) in result_groups.items():
        window_rows = [
            row
            for row in by_merchant[merchant]
            if day - timedelta(days=6) <= row["event_date"] <= day
        ]
        distinct_cards = len(group_rows(window_rows, "card_hash"))
        assert result_row["transactions_7d"] == len(window_rows)
        assert result_row["cards_7d"] >= 1 and abs(
            result_row["cards_7d"] - distinct_cards
        ) <= max(1, 0.05 * distinct_cards)


def test_review_sample_matches_stratum_fractions_and_is_deterministic(
    spark, medium_data, configure
):
    strata_sql = """
        SELECT txn_id, customer_id, CASE
            WHEN is_fraud THEN 'fraud'
            WHEN count(*) FILTER (is_alert) OVER (PARTITION BY customer_id) >= 3 THEN 'repeat_offender'
            ELSE 'other'
        END AS stratum
        FROM scored
    """
    sample = collect_rows(risk_weighted_review_sample(spark, medium_data))
    population = group_rows(query_shared_views(medium_data, strata_sql), "stratum")
    sample_by_id = group_rows(sample, "txn_id")
    for stratum, fraction in {
        "fraud": 0.90,
        "repeat_offender": 0.16,
        "other": 0.012,
    }.items():
        sampled_rows = [
            row | {"keep_probability": fraction}
            for row in population[stratum]
            if row["txn_id"] in sample_by_id
        ]
        assert_same_rows(group_rows(sample, "stratum")[stratum], sampled_rows)
        expected_count = len(population[stratum]) * fraction
        assert (
            abs(len(sampled_rows) - expected_count)
            <= 5 * math.sqrt(expected_count * (1 - fraction)) + 2
        )
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(risk_weighted_review_sample(spark, medium_data), sample)


def test_recalibration_matches_isotonic_regression(spark, awkward_data):
    score_counts_sql = """
        SELECT model_version, score::DOUBLE AS score, count(*) AS scored, count(*) FILTER (is_fraud) AS frauds
        FROM transactions JOIN replies USING (txn_id)
        WHERE version_reply_no = 1
        GROUP BY ALL
        ORDER BY ALL
    """
    expected = []
    for points in group_rows(
        query_shared_views(awkward_data, score_counts_sql), "model_version"
    ).values():
        cum_frauds, cum_scored = [
            [0, *accumulate(point[name] for point in points)]
            for name in ("frauds", "scored")
        ]
        for i, point in enumerate(points):
            # Closed-form (max-min) isotonic regression over all intervals containing this point.
            starts, ends = range(i + 1), range(i + 1, len(points) + 1)
            probability = max(
                min(
                    (cum_frauds[b] - cum_frauds[a]) / (cum_scored[b] - cum_scored[a])
                    for b in ends
                )
                for a in starts
            )
            expected.append(point | {"calibrated_probability": probability})
    assert_same_rows(score_recalibration(spark, awkward_data), expected)
