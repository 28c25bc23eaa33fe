"""Tests that shuffle, write and state sizes of jobs and streams grow at most linearly with their input."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.comparing import assert_same_rows, collect_rows, collect_column
from tests.support.plans import get_final_plan, rows_shuffled
from tests.support.rows import (
    Feed,
    make_arrival,
    arrivals,
    noon_plus,
    create_df,
    write_inputs,
)
from tillwatch import schemas
from tillwatch.jobs import silver
from tillwatch.operators import keyed, sieve
from tillwatch.operators.timeline import Timeline, so_far
from tillwatch.plans import features, windows
from tillwatch.plans.silver import deduplicate_arrivals
from tillwatch.sources import buckets
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Table
from tillwatch.streaming import memory


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(buckets, "_MOST_NAMED", 0)


def generate_arrivals(start, end):
    """Generate synthetic arrivals, each with a distinct customer ID."""
    return [make_arrival(i, customer_id=f"C{i}") for i in range(start, end)]


@pytest.mark.parametrize(
    ("most_words", "most_candidates"),
    [(1 << 20, 700), (2, 10_001)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS id")
    keys_df = spark.range(-1, 400).selectExpr("CAST(nullif(id, -1) AS INT) AS id")
    bloom_filter = sieve.Sieve.of(keys_df, ["id"], df)
    candidate_ids, excluded_ids = (
        [row.id for row in subset_df.collect()]
        for subset_df in (bloom_filter.candidates(df), bloom_filter.others(df))
    )
    assert {None, *range(400)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_candidates
    assert (
        len(candidate_ids + excluded_ids)
        == len({*candidate_ids, *excluded_ids})
        == 10_001
    )


def test_hot_key_arrivals_are_not_reshuffled_per_block(spark):
    df = spark.range(1_000).selectExpr("0 AS key", "-id AS time", "id")
    timeline = Timeline(["key"], ["time", "id"])
    result_df = timeline.on_arrival(
        df.limit(0), df, ["id"], lit(True), seen=so_far(F.sum, lit(1))
    )
    assert collect_column(result_df, "seen", "id") == [1] * 1_000
    assert rows_shuffled(result_df) <= 2_000


def test_first_per_key_low_shuffle_shuffles_only_duplicate_keys(spark, monkeypatch):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id >= 200 THEN id WHEN id >= 5 THEN id % 40 END AS key"
    )
    ranked_counts = []
    first_per_key = keyed.first_per_key

    def first_per_key_spy(candidates_df, *args):
        ranked_counts.append(candidates_df.count())
        return first_per_key(candidates_df, *args)

    monkeypatch.setattr(keyed, "first_per_key", first_per_key_spy)
    deduplicated_df = keyed.first_per_key_low_shuffle(df, ["key"], ["id"])
    assert collect_column(deduplicated_df, "id", "id") == [
        0,
        *range(5, 45),
        *range(200, 5_000),
    ]
    assert max(ranked_counts) < 500


@pytest.mark.parametrize(("named", "codec"), [(None, "zstd"), ("snappy", "snappy")])
def test_tables_use_zstd_unless_session_sets_codec(
    spark, lakehouse, configure, named, codec
):
    if named:
        configure("spark.sql.parquet.compression.codec", named)
    lakehouse.silver.overwrite(
        deduplicate_arrivals(create_df(spark, generate_arrivals(0, 3)))
    )
    assert {file.split(".")[-2] for file in lakehouse.silver.read().inputFiles()} == {
        codec
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_features_shuffle_by_merchant_only_above_broadcast_limit(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(keyed, "_MOST_BROADCAST_ROWS", int(broadcast))
    rows = arrivals(
        {"is_fraud": True},
        {},
        {"merchant_id": "M2"},
        {"merchant_id": None, "is_fraud": False},
    )
    features_df = features.with_hindsight(create_df(spark, rows))
    assert (
        "hashpartitioning(merchant_id" not in get_final_plan(features_df)
    ) == broadcast
    assert collect_column(features_df, "merchant_fraud_rate", "txn_id") == [
        0.5,
        0.5,
        0.0,
        None,
    ]


def spy_on_writes(monkeypatch, method_name, measure):
    """Patch a Table write method and return a list that collects measure(df) for each write."""
    measurements = []
    original_write = getattr(Table, method_name)

    def write_spy(table, df):
        measurements.append(measure(df))
        original_write(table, df)

    monkeypatch.setattr(Table, method_name, write_spy)
    return measurements


def test_bronze_load_skips_full_row_join_when_all_new_or_all_duplicate(
    spark, lakehouse, monkeypatch
):
    has_join = spy_on_writes(
        monkeypatch, "append", lambda df: "Join" in get_final_plan(df)
    )
    for start, end in [(0, 20), (0, 20), (20, 40), (30, 50)]:
        silver.load_bronze(lakehouse, create_df(spark, generate_arrivals(start, end)))
    assert has_join == [False, False, False, True]
    assert collect_column(lakehouse.bronze.read(), "record_id", "record_id") == list(
        range(50)
    )


def test_large_batch_state_lookup_does_not_shuffle_state(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df, **options):
        plans.append(get_final_plan(df))
        return materialize(df, **options)

    monkeypatch.setattr(memory, "materialize", materialize_spy)
    state_store = memory.BatchStateStore(
        spark, str(tmp_path), schemas.FEATURE_KEYS, key="customer_id"
    )
    state_store.remember(0, create_df(spark, generate_arrivals(0, 2_000)))
    loaded_ids = collect_column(
        state_store.around(create_df(spark, generate_arrivals(0, 20)), 1).filter(
            "NOT is_new"
        ),
        "txn_id",
    )
    assert {f"T{i}" for i in range(20)} <= set(loaded_ids) and len(loaded_ids) < 200
    assert ["hashpartitioning(customer_id" in plan for plan in plans] == [False]


def test_window_aggregation_partitions_scale_with_history_size(spark, configure):
    rows = [
        make_arrival(
            i,
            customer_id=[None, "C1"][i % 2],
            event_time=noon_plus(seconds=47 * i),
            amount=i % 5,
        )
        | ({} if i % 7 > 3 else {"amount": None})
        for i in range(-100, 99)
    ]
    events_df = create_df(spark, [*rows, make_arrival(99, event_time=None)])
    configure(windows.ROWS_PER_TASK_CONF, 10)
    actual_df = windows.customer_windows(events_df)
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    expected_df = windows.aggregate_window_metrics(events_df).selectExpr(
        "customer_id", *bounds, *windows.WINDOW_METRICS_SCHEMA.names
    )
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert actual_df.rdd.getNumPartitions() == 20


def test_silver_rebuild_does_not_shuffle_full_rows_by_txn_id(
    spark, lakehouse, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path / "data",
        card_transactions=[
            *generate_arrivals(1, 4),
            make_arrival(4, txn_id="T1", amount=99),
        ],
    )
    shuffled_by_id = spy_on_writes(
        monkeypatch,
        "overwrite",
        lambda df: "hashpartitioning(txn_id" in get_final_plan(df),
    )
    silver.rebuild(lakehouse, InputTables(spark, data_dir).arrivals)
    assert shuffled_by_id == [False]
    assert collect_column(lakehouse.silver.read(), "amount", "txn_id") == [10, 10, 10]


def test_large_silver_append_does_not_shuffle_all_existing_ids(
    spark, lakehouse, tmp_path, monkeypatch
):
    lakehouse.silver.overwrite(
        deduplicate_arrivals(create_df(spark, generate_arrivals(0, 2_000)))
    )
    shuffled_counts = spy_on_writes(monkeypatch, "append", rows_shuffled)
    silver.follow_bronze(
        lakehouse,
        Feed(spark, tmp_path / "feed").add(generate_arrivals(1_990, 2_010)).stream(),
    )
    assert 0 < max(shuffled_counts) < 200
    assert sorted(collect_column(lakehouse.silver.read(), "txn_id")) == sorted(
        f"T{i}" for i in range(2_010)
    )
