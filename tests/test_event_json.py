"""Tests for parsing JSON lines against the event contract. All malformed lines are synthetic."""

import random
from decimal import Decimal

import pytest

from tests.support.comparing import collect_rows
from tests.support.rows import make_event, create_df
from tests.support.wire import ParseFailure, parse_json_line, to_json_line
from tillwatch import schemas
from tillwatch.events import LAST_EVENT_MS, SPANISH_FIELD_ALIASES
from tillwatch.functions.event_json import parse_events

VALID_LINE = to_json_line(make_event())


def make_line(**raw_fields):
    return to_json_line(make_event(), **raw_fields)


def parse_lines(spark, lines, field_aliases=None):
    """Return the parsed event or a ParseFailure for each line."""
    lines_df = create_df(
        spark, [{"line_text": line} for line in lines], schemas.ARCHIVED_LINES
    )
    return [
        (
            ParseFailure(row["reason"], row["field_name"])
            if row["reason"]
            else {name: row[name] for name in schemas.EVENT.names}
        )
        for row in collect_rows(parse_events(lines_df, field_aliases))
    ]


def assert_parse_results(spark, cases):
    assert dict(zip(cases, parse_lines(spark, cases), strict=True)) == cases


def test_line_must_be_exactly_one_json_object(spark):
    non_objects = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        VALID_LINE[:40],
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
    ]
    nonstandard_json = [
        VALID_LINE + " x",
        VALID_LINE + "]}",
        VALID_LINE[:-1] + ",}",
        VALID_LINE.replace('"', "'"),
        make_line(lat="NaN"),
        make_line(mcc="05411"),
    ]
    malformed_extras = [
        make_line(extra='"\\q"'),
        make_line(extra='"a\tb"'),
        make_line(extra="[1,]"),
        VALID_LINE + ',{"end":"mark"}]}',
    ]
    assert_parse_results(
        spark,
        dict.fromkeys(
            non_objects + nonstandard_json + malformed_extras,
            ParseFailure("not_an_object"),
        ),
    )


def test_reports_first_failed_rule_and_first_invalid_field(spark):
    cases = {
        "{}": ParseFailure("missing_field", "txn_id"),
        make_line(txn_id="5", country="null"): ParseFailure("missing_field", "country"),
        make_line(mcc=None, MCC="5411"): ParseFailure("missing_field", "mcc"),
        make_line(channel='"pos"', mcc='"5411"', is_fraud="1"): ParseFailure(
            "wrong_type", "mcc"
        ),
        make_line(channel='"POS "', event_ms="-1"): ParseFailure(
            "unknown_channel", "channel"
        ),
        make_line(event_ms=str(LAST_EVENT_MS + 1), mcc=str(2**31)): ParseFailure(
            "out_of_range", "event_ms"
        ),
        make_line(event_ms="9" * 40): ParseFailure("out_of_range", "event_ms"),
        make_line(amount="9999999999.995"): ParseFailure("out_of_range", "amount"),
        make_line(amount="1e400"): ParseFailure("out_of_range", "amount"),
        make_line(mcc=str(2**31)): ParseFailure("out_of_range", "mcc"),
    }
    assert_parse_results(spark, cases)


def test_rejects_wrong_types_without_coercion(spark):
    invalid_values = {
        "txn_id": ["5", "true", "{}", '["T1"]'],
        "event_ms": ["1.0", "1e3", '"1"'],
        "amount": ['"10.00"', "false", "[1]"],
        "card_present": ['"true"', "0"],
        "lat": ['"NaN"', '""'],
    }
    assert_parse_results(
        spark,
        {
            make_line(**{name: text}): ParseFailure("wrong_type", name)
            for name in invalid_values
            for text in invalid_values[name]
        },
    )


def test_amounts_are_rounded_from_exact_decimal_literal(spark):
    rounded_amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "7": "7.00",
        "1.2345E2": "123.45",
        "1e-999999999": "0.00",
        "9999999999.994": "9999999999.99",
    }
    assert_parse_results(
        spark,
        {
            make_line(amount=literal): make_event(amount=Decimal(amount))
            for literal, amount in rounded_amounts.items()
        },
    )


def test_accepts_variations_allowed_by_contract(spark):
    cases = {
        f" \t{VALID_LINE}\r": make_event(),
        make_line(is_fraud=None, lat=None, device_id="null"): make_event(
            lat=None, device_id=None
        ),
        make_line(is_fraud="null", lon="-77", terminal_id='""'): make_event(
            terminal_id=""
        ),
        make_line(
            end='"mark"', broken="1", nested='{"mcc": "no"}', long=f'"{"x" * 100_000}"'
        ): make_event(),
        '{"mcc": "first", ' + VALID_LINE[1:]: make_event(),
        VALID_LINE.replace("txn_id", "txn\\u005fid"): make_event(),
        make_line(txn_id=r'"\u00d1 \"1\": 2\\\ud83d\ude00$1"'): make_event(
            txn_id='Ñ "1": 2\\\U0001f600$1'
        ),
    }
    assert_parse_results(spark, cases)


def test_fuzzed_lines_match_reference_parser(spark):
    rng = random.Random(1)

    def make_fuzzed_line():
        text = make_line(extra=r'[{"a": "\n"}, -1.5e3]')
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'"\\{}[],:-.0e 1n'])
                + text[offset + rng.randint(0, 2) :]
            )
        return text

    assert_parse_results(
        spark,
        {
            text: parse_json_line(text)
            for text in (make_fuzzed_line() for _ in range(5000))
        },
    )


def test_supports_field_aliases(spark):
    spanish_line = VALID_LINE
    for name, alias in SPANISH_FIELD_ALIASES.items():
        spanish_line = spanish_line.replace(f'"{name}":', f'"{alias}":')
    assert parse_lines(spark, [spanish_line, VALID_LINE], SPANISH_FIELD_ALIASES) == [
        make_event(),
        ParseFailure("missing_field", "txn_id"),
    ]
    with pytest.raises(ValueError, match="no field total"):
        parse_lines(spark, [VALID_LINE], {"total": "monto"})
