"""Strict JSON event parsing using only built-in Spark expressions.

Spark's JSON reader is too permissive to enforce a data contract: it coerces numbers to strings, loses
precision doing so and ignores content after the first value. Each string and number in a line is therefore
first rewritten as a tagged string: ``"abc"`` becomes ``":abc"`` and ``1.50`` becomes ``"1.50:"``. A single
parse then preserves both the original value and the JSON type of every field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillwatch import schemas
from tillwatch.events import CHANNELS, FIELDS, LAST_EVENT_MS, Field

# Patterns for JSON strings and numbers. An unterminated string matches to the end of the line, and a
# number used as an object key is left untagged, so both are still invalid JSON after tagging.
_STRING = r'"((?:[^"\\]++|\\.?)*+)(?:"|\z)'
_NUMBER = r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_events(
    lines_df: DataFrame, field_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and validate ``line_text``, adding the event columns, ``reason`` and ``field_name``.

    ``reason`` is null for a valid line. Otherwise it names the first failed validation rule
    (``not_an_object``, ``missing_field``, ``wrong_type``, ``unknown_channel``, ``out_of_range``),
    ``field_name`` is the first field that fails it, and the event column values are undefined.

    ``field_aliases`` maps field names to the producer's JSON keys where they differ.
    """
    field_aliases = field_aliases or {}
    if unknown_fields := set(field_aliases) - {field.name for field in FIELDS}:
        raise ValueError(f"The event has no field {', '.join(sorted(unknown_fields))}.")
    json_names = [field_aliases.get(field.name, field.name) for field in FIELDS]
    # The explode blocks predicate pushdown, which would otherwise re-parse the line for each field.
    parsed_df = lines_df.select(
        "*",
        explode(_parse_single_object(col("line_text"), json_names)).alias("_tokens"),
    )
    typed_df = parsed_df.withColumns(
        {field.column: _cast_field(field) for field in FIELDS}
    )
    return typed_df.select("*", inline(array(_first_validation_error()))).drop(
        "_tokens"
    )


def _parse_single_object(line: Column, json_names: list[str]) -> Column:
    """Return a one-element array holding the tagged fields, or holding null if the line is not exactly one JSON object.

    The line is parsed inside a JSON array, followed by a sentinel whose untagged key cannot occur in a
    tagged line. The sentinel is the second element only if the line is a single complete value.
    """
    tagged = regexp_replace(line, f"(?s){_STRING}|{_NUMBER}", '"$2:$1"')
    item_schema = schemas.schema(
        **{f":{name}": schemas.STRING for name in json_names}, end=schemas.STRING
    )
    parsed = from_json(
        concat(lit('{"items":['), tagged, lit(',{"end":"mark"}]}')),
        schemas.schema(items=ArrayType(item_schema), broken=schemas.STRING),
        _STRICT_JSON_OPTIONS,
    )
    token_schema = schemas.schema(
        **{field.name: schemas.STRING for field in FIELDS}, end=schemas.STRING
    )

    def extract_object(result: Column) -> Column:
        is_valid = (
            result["broken"].isNull() & get(result["items"], 1)["end"].isNotNull()
        )
        return when(is_valid, get(result["items"], 0).cast(token_schema))

    return transform(array(parsed), extract_object)


def _field_token(field: Field) -> Column:
    return col(f"_tokens.{field.name}")


def _cast_field(field: Field) -> Column:
    """Cast the field to its column type, returning null if it is out of range."""
    token = _field_token(field)
    number = substring_index(token, ":", 1)
    match field.kind:
        case "instant":
            millis = number.try_cast("long")
            return timestamp_millis(when(millis.between(0, LAST_EVENT_MS), millis))
        case "money":
            # Treat tiny values as zero: rounding 1e-999999999 as a decimal would materialize all of its zeros.
            return (
                when(F.abs(number.try_cast("double")) < 0.001, "0")
                .otherwise(number)
                .try_cast(schemas.MONEY)
            )
        case "int":
            return number.try_cast("int")
        case "degrees":
            return number.try_cast("double")
        case "flag":
            return token.eqNullSafe("true")
        case _:
            return substr(token, lit(2))


def _has_wrong_type(field: Field) -> Column:
    """Return whether the field has the wrong JSON type, or null if it is missing."""
    token = _field_token(field)
    match field.kind:
        case "text" | "channel":
            return ~token.startswith(":")
        case "flag":
            return ~token.isin("true", "false")
        case "instant" | "int":
            return ~token.rlike(r"^-?\d+:")
        case _:
            return ~token.rlike(r"^-?\d")


def _first_validation_error() -> Column:
    """Return the first failed check as a struct of ``reason`` and ``field_name``, or null for a valid line."""
    checks = [("not_an_object", None, col("_tokens").isNull())]
    checks += [
        ("missing_field", field.name, _field_token(field).isNull())
        for field in FIELDS
        if field.required
    ]
    checks += [("wrong_type", field.name, _has_wrong_type(field)) for field in FIELDS]
    checks += [("unknown_channel", "channel", ~col("channel").isin(*CHANNELS))]
    checks += [
        ("out_of_range", field.name, col(field.column).isNull())
        for field in FIELDS
        if field.kind in ("instant", "money", "int")
    ]
    return coalesce(
        *[
            when(
                failed,
                struct(
                    lit(reason).alias("reason"),
                    lit(name).cast("string").alias("field_name"),
                ),
            )
            for reason, name, failed in checks
        ]
    )
