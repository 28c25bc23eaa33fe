"""Builders for small test inputs. All customers, cards, devices and addresses are synthetic."""

import os
import time
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.tables import Table

INPUT_SCHEMAS = {
    "card_transactions": schemas.ARRIVALS,
    "history_lines": schemas.ARCHIVED_LINES,
    "topic_messages": schemas.MESSAGES,
    "merchants": schemas.MERCHANTS,
    "score_log": schemas.SCORE_LOG,
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def noon_plus(**offset: float) -> datetime:
    """Return noon UTC on the default test date, shifted by the given ``timedelta`` arguments."""
    return utc(2026, 2, 20, 12) + timedelta(**offset)


def make_event(**overrides: object) -> dict:
    """Build a purchase event from defaults and overrides. ``amount`` may be a string or an integer."""
    row = {
        "txn_id": "T1",
        "event_time": noon_plus(),
        "customer_id": "C1",
        "merchant_id": "M1",
        "terminal_id": "TERM-1",
        "channel": "POS",
        "card_hash": "CARD-1",
        "amount": "10.00",
        "currency": "PEN",
        "mcc": 5411,
        "card_present": True,
        "country": "PE",
        "lat": -12.0,
        "lon": -77.0,
        "device_id": "DEV-1",
        "source_ip": "192.0.2.1",
        "is_fraud": False,
    } | overrides
    return row | {"amount": Decimal(row["amount"])}


def make_arrival(number: int, **overrides: object) -> dict:
    """Build an arrival row with IDs derived from ``number`` and no arrival delay, unless overridden."""
    row = make_event(**{"txn_id": f"T{number}"} | overrides)
    return (
        {"record_id": number}
        | row
        | {"arrived_at": row.get("arrived_at", row["event_time"])}
    )


def arrivals(*row_overrides: dict) -> list[dict]:
    """Build one arrival row per dict of overrides, numbered from 1."""
    return [
        make_arrival(number, **overrides)
        for number, overrides in enumerate(row_overrides, start=1)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.ARRIVALS
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def split_into_chunks(rows: Sequence[dict], num_chunks: int) -> list[Sequence[dict]]:
    """Split rows into consecutive chunks of roughly equal size."""
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


class Feed:
    """A file-based streaming source that lets tests control the contents of each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: Path,
        schema: StructType = schemas.ARRIVALS,
    ):
        source_dir.mkdir()
        self._table = Table(spark, str(source_dir), schema)
        self._clock = int(time.time())

    def add(self, *batches: Iterable[dict]) -> "Feed":
        for rows in batches:
            self._clock += 1
            path = Path(self._table.path, f"{self._clock}.parquet")
            pq.write_table(to_arrow_table(rows, self._table.schema), path)
            os.utime(path, (self._clock, self._clock))
        return self

    def stream(self) -> DataFrame:
        return self._table.stream(files_per_batch=1)


def delete_last_commit(root: str) -> None:
    """Delete each checkpoint's latest commit under ``root`` to simulate a crash between batch write and commit."""
    commit_dirs = list(Path(root).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
