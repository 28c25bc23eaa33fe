"""Generate a small synthetic dataset dominated by edge cases.

Keys are skewed: a third of the rows share one customer, one merchant, one card and one device, and one
transaction is duplicated a hundred times. Timestamps tie and fall exactly on every boundary; IDs differ
only in case, padding or Unicode normalization form; sums overflow; and coordinates, devices and scores
cover every kind of missing value.
"""

import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.rows import make_arrival, utc, write_inputs
from tests.support.wire import MILLISECOND, to_json_line, encode_message

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)

START_TIMES = [
    utc(2025, 2, 28, 23, 55),
    utc(2026, 1, 11, 23, 55),
    utc(2026, 1, 30, 23, 55),
    utc(2026, 2, 10, 23, 55),
    utc(2026, 2, 15, 23, 55),
    utc(2026, 2, 21, 23, 55),
    utc(2026, 2, 28, 23, 55),
    utc(2026, 3, 1, 5, 55),
]
OFFSETS = [
    ZERO_DURATION,
    MILLISECOND,
    5 * MINUTE,
    5 * MINUTE + MILLISECOND,
    10 * MINUTE,
    60 * MINUTE,
    DAY,
    7 * DAY,
]
DELAYS = [
    ZERO_DURATION,
    MILLISECOND,
    MINUTE,
    MINUTE,
    10 * MINUTE,
    10 * MINUTE + MILLISECOND,
    3 * DAY,
    -MINUTE,
]
AMOUNTS = [
    "0.00",
    "-0.01",
    "0.99",
    "1.00",
    "1.00",
    "2.50",
    "8.00",
    "8.00",
    "8.01",
    "64.00",
    "9999999999.99",
]
POSITIONS = [
    (None, None),
    (-12.0, None),
    (math.nan, -77.0),
    (0.0, 0.0),
    (0.0, 180.0),
    (40.4, -3.7),
    (5.0, math.inf),
]
PROBABILITIES = [
    0.0,
    0.549949,
    0.54995,
    0.55,
    0.69995,
    0.7,
    0.84996,
    0.85,
    1.0,
    1.5,
    -1.0,
    math.nan,
    None,
]


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    rows = _random_arrivals(rng)
    return write_inputs(
        data_dir,
        card_transactions=rows,
        merchants=_random_merchants(rng),
        score_log=_random_responses(rng, rows),
        history_lines=_random_lines(rng, rows),
        topic_messages=_random_messages(rng, rows),
    )


def _ids(prefix: str, num_regular: int) -> list[str]:
    """Return a skewed pool of IDs to sample from, a third of which are the same hot key."""
    edge_case_ids = [
        f"{prefix}1 ",
        f"{prefix.lower()}1",
        "\xe9",
        "e\N{COMBINING ACUTE ACCENT}",
        "\uff21",
        "\U0001f600",
        "",
    ]
    distinct_ids = [
        f"{prefix}{number}" for number in range(num_regular)
    ] + edge_case_ids
    return distinct_ids + [f"{prefix}-HOT"] * (len(distinct_ids) // 2)


def _random_purchase(rng: random.Random) -> dict:
    customer_id = rng.choice(_ids("C", 20))
    lat, lon = (
        rng.choice(POSITIONS)
        if rng.random() < 0.3
        else (rng.uniform(-13, -11), rng.uniform(-78, -76))
    )
    return {
        "event_time": rng.choice(START_TIMES) + rng.choice(OFFSETS),
        "customer_id": customer_id,
        "merchant_id": rng.choice(_ids("M", 12)),
        "terminal_id": rng.choice([None, None, "TERM-1"]),
        "channel": rng.choice(["POS", "ECOMMERCE", "APP_MOVIL"]),
        "card_hash": customer_id,
        "amount": (
            rng.choice(AMOUNTS)
            if rng.random() < 0.5
            else Decimal(rng.randrange(30_000)) / 100
        ),
        "mcc": rng.choice([5411, 5411, 5812]),
        "card_present": rng.random() < 0.3,
        "country": rng.choice(["PE", "PE", "CL"]),
        "lat": lat,
        "lon": lon,
        "device_id": rng.choice(
            [
                None,
                "",
                "DEV-HOT",
                "DEV-HOT",
                f"NUEVO-{customer_id}",
                f"nuevo-{customer_id}",
            ]
        ),
        "is_fraud": rng.random() < 0.1,
    }


def _random_arrivals(rng: random.Random) -> list[dict]:
    purchases = [
        _random_purchase(rng) | {"txn_id": f"T{number}"} for number in range(600)
    ]
    # Add a chain of customers linked alternately by shared cards and devices, ending in a fraudulent purchase.
    for link in range(6):
        shared_ids = {
            "card_hash": f"LINK-{link // 2}",
            "device_id": f"LINK-{(link + 1) // 2}",
        }
        purchases.append(
            _random_purchase(rng)
            | shared_ids
            | {"customer_id": f"CHAIN-{link}", "is_fraud": link == 5}
        )
    purchases += rng.sample(purchases[:600], 30) + [purchases[0]] * 100
    purchases += [
        _random_purchase(rng) | {"txn_id": f"T{rng.randrange(600)}"} for _ in range(40)
    ]
    rng.shuffle(purchases)
    return [
        make_arrival(
            1000 + number,
            **purchase,
            arrived_at=purchase["event_time"] + rng.choice(DELAYS),
        )
        for number, purchase in enumerate(purchases)
    ]


def _random_merchants(rng: random.Random) -> list[dict]:
    merchant_ids = sorted(set(_ids("M", 10)) | {"M-IDLE"})
    return [
        {
            "merchant_id": merchant_id,
            "merchant_name": rng.choice(
                [None, "Bodega", "Bodega", " Ñandú's ", "x" * 600]
            ),
            "category_mcc": rng.choice([None, 5411, 5411, 5812]),
            "country": rng.choice([None, "PE", "PE"]),
        }
        for merchant_id in merchant_ids
    ]


def _random_responses(rng: random.Random, rows: list[dict]) -> list[dict]:
    responses = [
        {
            "score_id": number,
            "txn_id": row["txn_id"] if number % 50 else f"UNKNOWN-{number}",
            "model_version": rng.choice(["v1", "v1", "v2", "v2", "V1"]),
            "scored_at": row["arrived_at"] + rng.choice(DELAYS),
            "probability": (
                rng.choice(PROBABILITIES) if rng.random() < 0.6 else rng.random()
            ),
        }
        for number, row in enumerate(
            rng.choices([row for row in rows if row["arrived_at"].year == 2026], k=1100)
        )
    ]
    return responses + rng.sample(responses, 40)


def _random_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    def make_malformed_line(row: dict) -> str:
        return rng.choice(
            [
                "",
                to_json_line(row)[:-9],
                to_json_line(row, mcc='"5411"'),
                to_json_line(row, txn_id=None),
            ]
        )

    lines = [
        make_malformed_line(row) if rng.random() < 0.1 else to_json_line(row)
        for row in rows
    ]
    return [
        {
            "line_id": 3 * number,
            "file_name": f"export-{number % 3}.json",
            "line_text": line,
        }
        for number, line in enumerate(lines)
    ]


def _random_messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    def make_payload(row: dict) -> bytes | None:
        encoded = encode_message(row, version=rng.choice([1, 2, 2, 2]))
        malformed = [
            None,
            b"",
            encoded[:4],
            encoded[:-1],
            b"\1" + encoded[1:],
            b"\0\0\0\0\7" + encoded[5:],
        ]
        return rng.choice(malformed) if rng.random() < 0.1 else encoded

    return [
        {
            "message_id": row["record_id"],
            "topic_partition": len(row["merchant_id"]) % 6,
            "arrived_at": row["arrived_at"],
            "message_key": (
                rng.choice([None, b"M0"])
                if rng.random() < 0.1
                else row["merchant_id"].encode()
            ),
            "message_value": make_payload(row),
        }
        for row in rows
    ]
