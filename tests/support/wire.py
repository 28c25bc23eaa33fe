"""The two event encodings in plain Python, one row at a time, to check the distributed ones against."""

import io
import json
import struct
from collections.abc import Iterable
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from tests.support.rows import utc
from tillwatch.events import CHANNELS, FIELDS, LAST_EVENT_MS, FIELDS_BY_VERSION, Field

EPOCH = utc(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)

_JSON_TYPES = {
    "text": [str],
    "channel": [str],
    "flag": [bool],
    "instant": [int],
    "int": [int],
    "money": [int, Decimal],
    "degrees": [int, Decimal],
}


class ParseFailure(NamedTuple):
    reason: str
    field_name: str | None = None


def to_json_line(event: dict, **raw: str | None) -> str:
    """An event as a JSON line. ``raw`` gives the exact text of some fields, or None to leave them out."""
    texts = {}
    for field in FIELDS:
        value = (
            (event[field.column] - EPOCH) // MILLISECOND
            if field.kind == "instant"
            else event[field.column]
        )
        texts[field.name] = str(value) if field.kind == "money" else json.dumps(value)
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}'
            for name, text in (texts | raw).items()
            if text is not None
        )
        + "}"
    )


def parse_json_line(line: str) -> dict | ParseFailure:
    try:
        given = json.loads(line, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return ParseFailure("not_an_object")
    if not isinstance(given, dict):
        return ParseFailure("not_an_object")
    rules = {
        "missing_field": lambda field, value: field.required and value is None,
        "wrong_type": lambda field, value: value is not None
        and type(value) not in _JSON_TYPES[field.kind],
        "unknown_channel": lambda field, value: field.kind == "channel"
        and value not in CHANNELS,
        "out_of_range": lambda field, value: not _in_range(field, value),
    }
    for reason, broken in rules.items():
        for field in FIELDS:
            if broken(field, given.get(field.name)):
                return ParseFailure(reason, field.name)
    return _as_event(given)


def encode_message(event: dict, version: int = 2) -> bytes:
    encoded = b"\0" + version.to_bytes(4, "big")
    for field in FIELDS_BY_VERSION[version]:
        value = event[field.column]
        if field.optional:
            encoded += _encode_long(value is not None)
        if value is not None:
            encoded += _write(field, value)
    return encoded


def decode_message(value: bytes | None) -> tuple[str, dict | None]:
    """A message's status, and its event if it is readable."""
    if value is None:
        return "no_value", None
    if len(value) < 5:
        return "too_short", None
    if value[0] != 0:
        return "bad_magic", None
    version = int.from_bytes(value[1:5], "big")
    if version not in FIELDS_BY_VERSION:
        return "unknown_schema", None
    body, given = io.BytesIO(value[5:]), {}
    try:
        for field in FIELDS_BY_VERSION[version]:
            if not field.optional or _get_option([False, True], _read_long(body)):
                given[field.name] = _read_field(field, body)
                _require(_in_range(field, given[field.name]))
    except ValueError:
        return "bad_body", None
    return f"schema_{version}", _as_event(given)


def decode_valid_arrivals(messages: Iterable[dict]) -> list[dict]:
    """The events of the readable messages, as rows of a table of arrivals."""
    return [
        {"record_id": message["message_id"]}
        | event
        | {"arrived_at": message["arrived_at"]}
        for message in messages
        if (event := decode_message(message["message_value"])[1])
    ]


def _in_range(field: Field, value: object) -> bool:
    match field.kind:
        case "instant":
            return 0 <= value <= LAST_EVENT_MS
        case "int":
            return -(2**31) <= value < 2**31
        case "money":
            return Decimal("-9999999999.995") < value < Decimal("9999999999.995")
    return True


def _as_event(given: dict) -> dict:
    event = {field.column: given.get(field.name) for field in FIELDS}
    position = {
        axis: float(event[axis]) for axis in ("lat", "lon") if event[axis] is not None
    }
    converted = {
        "event_time": EPOCH + given["event_ms"] * MILLISECOND,
        "amount": Decimal(given["amount"]).quantize(Decimal("0.01"), ROUND_HALF_UP),
        "is_fraud": bool(event["is_fraud"]),
    }
    return event | position | converted


def _write(field: Field, value: object) -> bytes:
    match field.kind:
        case "text":
            return _encode_long(len(value.encode())) + value.encode()
        case "instant":
            return _encode_long((value - EPOCH) // MILLISECOND)
        case "channel":
            return _encode_long(CHANNELS.index(value))
        case "money":
            cents = int(value * 100)
            size = max(cents, ~cents).bit_length() // 8 + 1
            return _encode_long(size) + cents.to_bytes(size, "big", signed=True)
        case "flag":
            return bytes([value])
        case "degrees":
            return struct.pack("<d", value)
    return _encode_long(value)


def _encode_long(number: int) -> bytes:
    rest = number * 2 if number >= 0 else -number * 2 - 1
    encoded = b""
    while rest > 127:
        rest, low = divmod(rest, 128)
        encoded += bytes([low + 128])
    return encoded + bytes([rest])


def _read_field(field: Field, body: io.BytesIO) -> object:
    match field.kind:
        case "text":
            return _read_bytes(body, _read_long(body)).decode()
        case "channel":
            return _get_option(CHANNELS, _read_long(body))
        case "money":
            cents = _read_bytes(body, _read_long(body))
            _require(len(cents) > 0)
            return Decimal(int.from_bytes(cents, "big", signed=True)) / 100
        case "flag":
            return _get_option([False, True], _read_bytes(body, 1)[0])
        case "degrees":
            return struct.unpack("<d", _read_bytes(body, 8))[0]
    return _read_long(body)


def _read_long(body: io.BytesIO) -> int:
    groups = [_read_bytes(body, 1)[0]]
    while groups[-1] > 127:
        groups.append(_read_bytes(body, 1)[0])
    number = sum(group % 128 * 128**place for place, group in enumerate(groups))
    _require(len(groups) <= 10 and number < 2**64)
    return -(number + 1) // 2 if number % 2 else number // 2


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    taken = body.read(max(size, 0))
    _require(len(taken) == size)
    return taken


def _get_option(options: list | tuple, index: int) -> object:
    _require(0 <= index < len(options))
    return options[index]


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("not a legal event")
