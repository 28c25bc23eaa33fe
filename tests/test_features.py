"""Tests for boundary conditions and incremental updates of the nine features."""

from decimal import Decimal

import pytest

from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    select,
    run_reference_query,
    collect_column,
)
from tests.support.rows import (
    make_arrival,
    arrivals,
    noon_plus,
    create_df,
    utc,
    write_inputs,
)
from tillwatch import schemas
from tillwatch.plans import features, silver
from tillwatch.queries.gold import gold_features_incremental


def compute_feature(spark, name, *rows, build=features.with_hindsight):
    return collect_column(build(create_df(spark, arrivals(*rows))), name)


def test_velocity_includes_both_window_bounds_and_ties(spark):
    times = [
        noon_plus(),
        noon_plus(minutes=5),
        noon_plus(minutes=5),
        noon_plus(minutes=10, milliseconds=1),
    ]
    assert compute_feature(
        spark, "vel_customer_5m", *[{"event_time": time} for time in times]
    ) == [1, 3, 3, 1]


def test_spend_is_null_only_while_window_sum_overflows(spark):
    max_amount_row = {"amount": "9999999999.99"}
    later_rows = [
        {"event_time": noon_plus(minutes=60)},
        {"event_time": noon_plus(minutes=60, milliseconds=1)},
    ]
    assert compute_feature(spark, "sum_customer_60m", max_amount_row, *later_rows) == [
        Decimal("9999999999.99"),
        None,
        Decimal("20.00"),
    ]


def test_geo_distance_does_not_forward_fill_missing_positions(spark):
    rows = [
        {"event_time": noon_plus(hours=hour), "lat": lat}
        for hour, lat in enumerate([0.0, None, 10.0, 11.0])
    ]
    assert compute_feature(spark, "geo_distance", *rows) == [0.0, 0.0, 0.0, 111.19]


def test_geo_speed_is_high_on_both_round_trip_legs_and_zero_for_tied_timestamps(spark):
    rows = [
        {"event_time": noon_plus(hours=hour), "lat": lat}
        for hour, lat in [(0, 0.0), (1, 10.0), (2, 0.0), (2, 10.0)]
    ]
    assert compute_feature(spark, "geo_speed", *rows) == [0.0, 1111.95, 1111.95, 0.0]


def test_z_score_is_zero_for_single_or_constant_amounts(spark):
    assert (
        compute_feature(
            spark,
            "z_amount_customer",
            {"customer_id": "lone"},
            *[{"amount": "0.10"}] * 3,
        )
        == [0.0] * 4
    )


def test_flags_are_never_null(spark):
    devices = [
        {"device_id": device} for device in ("DEV-NUEVO-1", "dev-nuevo-1", "", None)
    ]
    assert compute_feature(spark, "new_device", *devices) == [1, 0, 0, 0]
    times = [
        utc(2026, 2, 1),
        utc(2026, 2, 1, 5, 59, 59, 999_000),
        utc(2026, 2, 1, 6),
        utc(2026, 2, 1, 23, 59),
    ]
    assert compute_feature(
        spark, "odd_hour", *[{"event_time": time} for time in times]
    ) == [1, 1, 0, 0]


@pytest.mark.parametrize(
    ("build", "rates"),
    [
        (features.with_hindsight, [0.3333] * 3),
        (features.point_in_time, [0.0, 0.0, 0.5]),
    ],
)
def test_only_hindsight_fraud_rate_includes_same_timestamp_rows(spark, build, rates):
    rows = [{"is_fraud": True}, {}, {"event_time": noon_plus(milliseconds=1)}]
    assert compute_feature(spark, "merchant_fraud_rate", *rows, build=build) == rates


def test_training_features_do_not_leak_own_label_or_future_rows(spark):
    def build_training_features(rows):
        return (
            features.point_in_time(create_df(spark, rows))
            .filter("record_id < 5")
            .select(*schemas.FEATURES.names)
        )

    past_rows = [
        make_arrival(i, event_time=noon_plus(minutes=i), amount=i**2) for i in range(5)
    ]
    relabelled_row = past_rows[-1] | {"is_fraud": True}
    future_row = make_arrival(
        5, event_time=noon_plus(minutes=5), amount=5000, is_fraud=True
    )
    assert_same_rows(
        build_training_features([*past_rows[:-1], relabelled_row, future_row]),
        collect_rows(build_training_features(past_rows)),
    )


def test_incremental_output_matches_diff_of_two_full_builds(spark, data_dir, tmp_path):
    earlier_arrivals = select(
        data_dir, "FROM card_transactions WHERE arrived_at < '2026-03-01'"
    )
    old_rows = run_reference_query(
        write_inputs(tmp_path, card_transactions=earlier_arrivals), "gold_features"
    )
    old_by_id = {row["txn_id"]: row for row in old_rows}
    expected = [
        row | {"change_kind": "updated" if row["txn_id"] in old_by_id else "inserted"}
        for row in run_reference_query(data_dir, "gold_features")
        if row != old_by_id.get(row["txn_id"])
    ]
    assert_same_rows(gold_features_incremental(spark, data_dir), expected)
