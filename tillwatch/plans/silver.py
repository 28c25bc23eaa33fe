"""Bronze-to-silver transformations: validate raw arrivals and deduplicate them by ``txn_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, concat_ws, count, struct, when

from tillwatch import schemas
from tillwatch.functions.clock import utc_date
from tillwatch.operators.keyed import (
    first_per_key,
    first_per_key_low_shuffle,
    lookup_join,
)
from tillwatch.sources.scratch import materialize

_COMPARED_COLUMNS = (
    "event_time",
    "customer_id",
    "merchant_id",
    "channel",
    "amount",
    "is_fraud",
)


def is_valid() -> Column:
    """Return a predicate for a non-negative amount, the only validation rule for a decoded event."""
    return col("amount") >= 0


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC purchase date used to partition bronze and silver."""
    return events.withColumn("event_date", utc_date("event_time"))


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the first valid arrival per ``txn_id``, keeping all columns and adding ``event_date``.

    Validation runs before deduplication, so a corrected record replaces one with a negative amount. If the
    ``from_topic`` column is present, batch records take precedence over topic messages with the same arrival time.
    """
    return with_event_date(
        first_per_key(
            arrivals.filter(is_valid()), ["txn_id"], _deduplication_order(arrivals)
        )
    )


def deduplicate_arrivals_low_shuffle(arrivals: DataFrame) -> DataFrame:
    """Deduplicate stored arrivals like :func:`deduplicate_arrivals`, but shuffle less data.

    Use this when the next step does not benefit from partitioning by ``txn_id``.
    The result is backed by intermediate tables.
    """
    return with_event_date(
        first_per_key_low_shuffle(
            arrivals.filter(is_valid()), ["txn_id"], _deduplication_order(arrivals)
        )
    )


def _deduplication_order(arrivals: DataFrame) -> list[Column | str]:
    arrived_at, record_id = schemas.ARRIVAL_ORDER
    origin_order = (
        [col("from_topic").eqNullSafe(True)] if "from_topic" in arrivals.columns else []
    )
    return [arrived_at, *origin_order, record_id]


def get_rejected_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the full arrival records excluded from silver, each with a rejection ``reason``.

    The reason is ``negative_amount``, ``repeat`` for a duplicate that matches the retained record, or
    ``conflict`` for one that does not. Conflicts list the mismatched columns in ``differing_fields``.

    Nearly all IDs are unique and valid, so the few duplicate or invalid ones are found first, using only two columns.
    """
    txn_stats = arrivals.groupBy("txn_id").agg(
        count("*").alias("sendings"), bool_and(is_valid()).alias("valid")
    )
    candidate_ids = materialize(
        txn_stats.filter("sendings > 1 OR NOT valid").select("txn_id")
    )
    candidates = materialize(arrivals.join(candidate_ids, "txn_id", "left_semi"))
    deduplicated = deduplicate_arrivals(candidates).select(
        "txn_id",
        col("record_id").alias("kept_record_id"),
        struct(*_COMPARED_COLUMNS).alias("kept"),
    )
    rejected = lookup_join(candidates, deduplicated, "txn_id").filter(
        ~col("record_id").eqNullSafe(col("kept_record_id"))
    )
    differing_fields = concat_ws(
        ",",
        *[when(col(name) != col(f"kept.{name}"), name) for name in _COMPARED_COLUMNS],
    )
    return rejected.withColumns(
        {
            "reason": when(~is_valid(), "negative_amount")
            .when(differing_fields == "", "repeat")
            .otherwise("conflict"),
            "differing_fields": when(
                is_valid() & (differing_fields != ""), differing_fields
            ),
        }
    ).select(*schemas.REJECTED_ARRIVALS.names)
