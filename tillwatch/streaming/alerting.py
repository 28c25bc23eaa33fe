"""Alerting streams. Each writes a micro-batch's alerts exactly once and persists the state the next batch needs."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwatch import schemas
from tillwatch.functions.clock import to_micros, micros_between
from tillwatch.functions.geo import (
    MAX_PLAUSIBLE_KMH,
    has_valid_position,
    location_point,
)
from tillwatch.functions.risk import is_valid_probability, to_score
from tillwatch.operators.keyed import first_per_key
from tillwatch.operators.timeline import Timeline, running_exclusive
from tillwatch.plans import alerts, features
from tillwatch.schemas import (
    ARRIVALS,
    DOUBLE,
    TIMESTAMP,
    LONG,
    FEATURE_KEYS,
    STRING,
    select_fields,
    schema,
)
from tillwatch.session import run_in_parallel
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import BatchPartitionedTable
from tillwatch.streaming.backlog import PendingRowBuffer
from tillwatch.streaming.memory import BatchStateStore
from tillwatch.streaming.runner import build_foreach_batch_writer

# Maximum delay between a transaction's arrival and a usable reply.
REPLY_TIMEOUT = timedelta(minutes=10)

LOCATION_EVENT_SCHEMA = select_fields(
    ARRIVALS,
    "record_id",
    "txn_id",
    "customer_id",
    "event_time",
    "lat",
    "lon",
    "arrived_at",
)
TRAVEL_ALERT_SCHEMA = schema(
    schema(record_id=LONG),
    FEATURE_KEYS,
    previous_txn_id=STRING,
    geo_distance=DOUBLE,
    geo_speed=DOUBLE,
)

SCORE_REQUEST_SCHEMA = schema(FEATURE_KEYS, arrived_at=TIMESTAMP)
SCORE_REPLY_SCHEMA = select_fields(
    schemas.SCORE_LOG, "txn_id", "score_id", "scored_at", "probability"
)
SCORE_ALERT_SCHEMA = schema(
    FEATURE_KEYS, scored_at=TIMESTAMP, probability=DOUBLE, risk_level=STRING
)

RAISED_ALERT_SCHEMA = schema(FEATURE_KEYS, probability=DOUBLE)
ESCALATION_SCHEMA = schema(
    FEATURE_KEYS, alerts_7d=LONG, mean_risk=DOUBLE, max_risk=DOUBLE
)


def build_travel_alert_writer(
    arrivals: DataFrame, table: BatchPartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that alerts when the travel speed from a customer's anchor to a new event exceeds 900 km/h.

    The anchor is the latest event so far, by event time, with a valid position; ties go to the earliest
    arrival. An event that is not newer than the anchor is late or a duplicate, and raises no alert.
    """
    anchor_order = [desc("event_time"), *schemas.ARRIVAL_ORDER]
    anchor_candidate = struct(
        "event_time",
        -unix_micros("arrived_at"),
        bitwise_not("record_id"),
        "txn_id",
        "lat",
        "lon",
    )

    def select_anchors(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["customer_id"], anchor_order)

    state_store = BatchStateStore(
        table.spark,
        f"{checkpoint}/anchors",
        LOCATION_EVENT_SCHEMA,
        select_anchors,
        key="customer_id",
    )

    def detect_impossible_travel(batch: DataFrame, batch_id: int) -> DataFrame:
        with_anchors = Timeline(["customer_id"], schemas.ARRIVAL_ORDER).annotate(
            state_store.around(batch, batch_id),
            anchor=running_exclusive(F.max, anchor_candidate),
        )
        return (
            with_anchors.filter("is_new AND event_time > anchor.event_time")
            .withColumns(
                features.travel_feature_exprs(col("anchor"))
                | {"previous_txn_id": col("anchor.txn_id")}
            )
            .filter(col("geo_speed") > MAX_PLAUSIBLE_KMH)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            table.spark,
            lambda: table.put(detect_impossible_travel(batch, batch_id), batch_id),
            lambda: state_store.remember(batch_id, batch),
        )

    return build_foreach_batch_writer(
        arrivals.filter(has_valid_position(location_point())).select(
            *LOCATION_EVENT_SCHEMA.names
        ),
        checkpoint,
        process_batch,
    )


def build_score_alert_writer(
    transactions: DataFrame,
    score_log: DataFrame,
    table: BatchPartitionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Build a writer that alerts based on each transaction's first successful reply within ten minutes of arrival.

    Transactions must be unique and ordered by ``arrived_at``, and replies ordered by ``scored_at``.
    Either stream may run arbitrarily far ahead of the other. The first matching reply resolves a
    transaction, so its alert is emitted without waiting for the timeout. Rows that are ahead of
    the other stream are buffered and excluded from the join until it catches up.
    """
    combined = transactions.select(*SCORE_REQUEST_SCHEMA.names).unionByName(
        score_log.filter(is_valid_probability(col("probability"))).select(
            *SCORE_REPLY_SCHEMA.names
        ),
        allowMissingColumns=True,
    )
    state_store = BatchStateStore(
        table.spark, f"{checkpoint}/waiting", combined.schema, period=1
    )
    release_times = {
        "scored_at": unix_micros("arrived_at"),
        "arrived_at": unix_micros("scored_at") - to_micros(REPLY_TIMEOUT),
    }
    buffer = PendingRowBuffer(
        table.spark, f"{checkpoint}/ahead", combined.schema, release_times
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        join_state, watermarks = buffer.advance(
            state_store.recall(batch_id).unionByName(batch), batch_id
        )
        requests = join_state.filter("arrived_at IS NOT NULL").select(
            *SCORE_REQUEST_SCHEMA.names
        )
        replies = join_state.filter("scored_at IS NOT NULL").select(
            *SCORE_REPLY_SCHEMA.names
        )
        matches = requests.join(replies, "txn_id").filter(
            micros_between("arrived_at", "scored_at").between(
                0, to_micros(REPLY_TIMEOUT)
            )
        )
        # Rebalance to drop the join's partitioning; otherwise Spark does not split a skewed txn_id with many replies.
        with cached(
            first_per_key(matches.hint("rebalance"), ["txn_id"], schemas.SCORE_ORDER)
        ) as first_matches:
            new_alerts = alerts.filter_alerted_transactions(
                first_matches.withColumn("probability", to_score("probability"))
            )
            unmatched = _evict_expired_join_state(join_state, watermarks).join(
                first_matches.select("txn_id"), "txn_id", "left_anti"
            )
            run_in_parallel(
                table.spark,
                lambda: table.put(new_alerts, batch_id),
                lambda: state_store.replace(batch_id, unmatched),
            )

    return build_foreach_batch_writer(combined, checkpoint, process_batch)


def _evict_expired_join_state(
    join_state: DataFrame, watermarks: Mapping[str, int]
) -> DataFrame:
    """Evict transactions whose deadline is behind the reply watermark, and replies behind the arrival watermark."""
    is_expired_request = (
        unix_micros("arrived_at") + to_micros(REPLY_TIMEOUT) < watermarks["scored_at"]
    )
    is_expired_reply = unix_micros("scored_at") < watermarks["arrived_at"]
    return join_state.filter(
        ~coalesce(is_expired_request, is_expired_reply, lit(False))
    )


def build_escalation_writer(
    raised_alerts: DataFrame, table: BatchPartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that escalates a customer's third and later alerts in seven days. Requires event-time order."""
    state_store = BatchStateStore(
        table.spark,
        f"{checkpoint}/recent_alerts",
        RAISED_ALERT_SCHEMA,
        _filter_to_escalation_window,
        key="customer_id",
    )

    def find_escalations(batch: DataFrame, batch_id: int) -> DataFrame:
        return alerts.escalations(state_store.around(batch, batch_id)).filter("is_new")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            table.spark,
            lambda: table.put(find_escalations(batch, batch_id), batch_id),
            lambda: state_store.remember(batch_id, batch),
        )

    return build_foreach_batch_writer(
        raised_alerts.select(*RAISED_ALERT_SCHEMA.names), checkpoint, process_batch
    )


def _filter_to_escalation_window(held: DataFrame) -> DataFrame:
    return held.filter(
        micros_between("event_time", _max_timestamp(held, "event_time"))
        <= to_micros(alerts.ESCALATION_WINDOW)
    )


def _max_timestamp(df: DataFrame, time_col: str) -> Column:
    return df.agg(F.max(time_col)).scalar()
