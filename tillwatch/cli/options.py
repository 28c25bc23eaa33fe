"""CLI option definitions, as keyword arguments for ``argparse``."""

from argparse import ArgumentTypeError
from datetime import date

from tillwatch.events import FIELDS_BY_VERSION
from tillwatch.queries import get_query_registry


def pair(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    # Inputs
    "exports": {"help": "a folder of JSON-lines files with one event per line"},
    "spanish": {
        "action": "store_true",
        "help": "the exports name their fields in Spanish",
    },
    "spelling": {
        "action": "append",
        "type": pair,
        "metavar": "FIELD=NAME",
        "help": "a field's name in the exports",
    },
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "arrivals": {"help": "a table of decoded events as they arrived, such as bronze"},
    "merchants": {"help": "the merchant master table"},
    "score_log": {"help": "the table of the scoring service's replies"},
    "data": {"help": "a folder with the input tables, each as <name>.parquet"},
    "sql": {
        "help": "a local folder of report files to run instead of the built-in ones"
    },
    # Outputs
    "lakehouse": {"help": "the root folder of the bronze, silver and gold layers"},
    "format": {
        "help": "the tables' storage format, such as orc or delta (default: %(default)s)"
    },
    "table": {"help": "the folder of the bronze table"},
    "target_mb": {
        "type": int,
        "help": "the size in MiB that a data file should have (default: %(default)s)",
    },
    "quarantine": {"help": "the folder of the table for rejected input"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
    # Streams
    "batch_limit": {
        "type": int,
        "help": "messages per batch from Kafka (default: 2000), or files from a folder",
    },
    "drain": {
        "action": "store_true",
        "help": "stop after catching up instead of waiting for more",
    },
    "echo_rows": {
        "type": int,
        "help": "how many changed windows to print per batch (default: %(default)s)",
    },
    # Dates
    "report_date": {
        **_DATE,
        "help": "the UTC date that the reports look back from (default: today)",
    },
    "since": {**_DATE, "help": "the first UTC arrival date of the new rows"},
    "validation_start": {
        **_DATE,
        "help": "rows from this UTC date on validate the model; earlier ones train it",
    },
    "weeks": {**_DATE, "nargs": "+", "help": "the first date of each week to score"},
    # Models
    "model": {"help": "the folder of a saved model"},
    "registry": {"help": "the folder of the model versions"},
    "version": {"help": "the name of the new model version"},
    "max_depth": {"type": int, "help": "the depth of each tree (default: %(default)s)"},
    "trees": {
        "type": int,
        "help": "the number of boosted trees (default: %(default)s)",
    },
    # Others
    "schema_id": {
        "type": int,
        "choices": sorted(FIELDS_BY_VERSION),
        "help": "the event's version (default: %(default)s)",
    },
    "load_no": {
        "type": int,
        "help": "the number to record with the rows that this load inserts",
    },
    "name": {
        "choices": sorted(get_query_registry()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
