"""Tests for batch job output, idempotency and handling of missing input."""

import logging
from datetime import date
from pathlib import Path

import pytest

from tests.support.comparing import assert_same_rows, group_rows, collect_rows, select
from tests.support.rows import (
    make_arrival,
    arrivals,
    noon_plus,
    create_df,
    utc,
    write_inputs,
)
from tests.support.wire import decode_valid_arrivals, encode_message
from tillwatch import schemas
from tillwatch.jobs import silver
from tillwatch.queries.reports import run_report_battery
from tillwatch.queries.silver import create_and_load_lakehouse, keep_lakehouse_current
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.tables import SchemaMismatchError, Table

REPORT_DATE = date(2026, 3, 1)


def test_lakehouse_creation_is_idempotent_and_rejects_different_root(
    spark, lakehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "data",
        card_transactions=arrivals({}, {"txn_id": "T1"}, {"amount": -1}),
    )
    first_run_rows = collect_rows(create_and_load_lakehouse(spark, data_dir))
    assert_same_rows(create_and_load_lakehouse(spark, data_dir), first_run_rows)
    assert [
        spark.table(f"{layer}.transactions").count() for layer in ("bronze", "silver")
    ] == [3, 1]
    with pytest.raises(ValueError, match="already has bronze.transactions"):
        lakehouse.declare()


def test_catalog_reflects_each_stage_and_recreation_preserves_rows(
    spark, awkward_data, tmp_path
):
    # Add a message that ties with a record on every sort key except its source.
    tied_record = make_arrival(
        10**6, event_time=noon_plus(days=-400), arrived_at=noon_plus()
    )
    tied_message = tied_record | {
        "message_id": 10**6,
        "message_value": encode_message(tied_record | {"is_fraud": True}),
    }
    records = [
        *select(awkward_data, "FROM card_transactions WHERE record_id % 2 = 0"),
        tied_record,
    ]
    messages = [*select(awkward_data, "FROM topic_messages"), tied_message]
    initial_records = [row for row in records if row["arrived_at"] < utc(2026, 2, 16)]
    events = decode_valid_arrivals(messages)

    def merge_and_deduplicate(stored_rows, *sources):
        ranked = [
            (row["arrived_at"], rank, row["record_id"], row)
            for rank, rows in enumerate(sources)
            for row in rows
        ]
        valid_rows = [row for *_, row in sorted(ranked) if row["amount"] >= 0]
        return [
            txn_rows[0]
            for txn_rows in group_rows([*stored_rows, *valid_rows], "txn_id").values()
        ]

    initial_silver = merge_and_deduplicate([], initial_records)
    stages = [
        (initial_records, initial_silver),
        (initial_records + events, initial_silver),
        *[(records + events, merge_and_deduplicate(initial_silver, records, events))]
        * 2,
    ]
    expected = [
        {
            "stage_no": stage_no,
            "layer": layer,
            "event_date": day,
            "row_count": len(rows),
            "frauds": sum(row["is_fraud"] for row in rows),
            "amount_total": sum(row["amount"] for row in rows),
        }
        for stage_no, layers in enumerate(stages, start=1)
        for layer, stored_rows in zip(("bronze", "silver"), layers)
        for day, rows in group_rows(
            [row | {"day": row["event_time"].date()} for row in stored_rows], "day"
        ).items()
    ]
    data_dir = write_inputs(
        tmp_path, card_transactions=records, topic_messages=messages
    )
    assert_same_rows(keep_lakehouse_current(spark, data_dir), expected)


def test_silver_rebuild_rejects_table_without_event_schema(
    spark, lakehouse, small_data
):
    with pytest.raises(SchemaMismatchError, match="amount should be decimal"):
        silver.rebuild(
            lakehouse,
            Table(
                spark, InputTables(spark, small_data).score_log.path, schemas.ARRIVALS
            ),
        )


def test_late_row_is_stored_under_its_event_date_and_reload_is_idempotent(
    spark, lakehouse
):
    late_timestamps = {
        "event_time": noon_plus(days=-1),
        "arrived_at": noon_plus(days=1),
    }
    late_and_duplicate_df = create_df(
        spark,
        [
            make_arrival(2, **late_timestamps),
            make_arrival(3, txn_id="T1", **late_timestamps),
        ],
    )
    silver.merge_load(lakehouse, create_df(spark, [make_arrival(1)]), 1)
    silver.merge_load(lakehouse, late_and_duplicate_df, 2)
    silver.merge_load(lakehouse, late_and_duplicate_df, 3)
    silver_df = lakehouse.silver_by_load.read().select(
        "txn_id", "event_date", "load_no"
    )
    assert sorted(map(tuple, silver_df.collect())) == [
        ("T1", date(2026, 2, 20), 1),
        ("T2", date(2026, 2, 19), 2),
    ]


def test_merchant_upsert_is_idempotent(spark, lakehouse):
    lakehouse.merchants.overwrite(
        create_df(spark, [{"merchant_id": "M1"}], schemas.MERCHANTS)
    )
    transactions_df = create_df(spark, arrivals({}, {"merchant_id": "M2"}))
    changes_df = silver.upsert_merchants(lakehouse, transactions_df).select(
        "merchant_id", "change_kind"
    )
    assert dict(changes_df.collect()) == {"M1": "updated", "M2": "inserted"}
    merged_rows = collect_rows(lakehouse.merchants.read())
    assert silver.upsert_merchants(lakehouse, transactions_df).isEmpty()
    assert_same_rows(lakehouse.merchants.read(), merged_rows)
