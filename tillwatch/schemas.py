"""Explicit schemas for the stored tables. Reads never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillwatch.events import FIELDS

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
WIDE_INTEGER = DecimalType(38, 0)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``source``, in the given order."""
    return StructType([source[name] for name in names])


_COLUMN_TYPES = {
    "text": STRING,
    "instant": TIMESTAMP,
    "channel": STRING,
    "money": MONEY,
    "int": INT,
    "flag": BOOLEAN,
    "degrees": DOUBLE,
}

EVENT = schema(**{field.column: _COLUMN_TYPES[field.kind] for field in FIELDS})

# Inputs
ARRIVALS = schema(schema(record_id=LONG), EVENT, arrived_at=TIMESTAMP)
ARCHIVED_LINES = schema(line_id=LONG, file_name=STRING, line_text=STRING)
MESSAGES = schema(
    message_id=LONG,
    topic_partition=INT,
    arrived_at=TIMESTAMP,
    message_key=BINARY,
    message_value=BINARY,
)
MERCHANTS = schema(
    merchant_id=STRING, merchant_name=STRING, category_mcc=INT, country=STRING
)
SCORE_LOG = schema(
    score_id=LONG,
    txn_id=STRING,
    model_version=STRING,
    scored_at=TIMESTAMP,
    probability=DOUBLE,
)

ARRIVAL_ORDER = ("arrived_at", "record_id")
MESSAGE_ORDER = ("arrived_at", "message_id")
EVENT_ORDER = ("event_time", "txn_id")
SCORE_ORDER = ("scored_at", "score_id")

# Bronze and silver
LINE_PROVENANCE = schema(source_file=STRING, line_no=LONG, line_hash=LONG)
BRONZE = schema(ARRIVALS, event_date=DATE)
BRONZE_BY_ORIGIN = schema(BRONZE, from_topic=BOOLEAN)
BRONZE_HISTORY = schema(ARRIVALS, LINE_PROVENANCE, event_date=DATE)
SILVER = schema(
    select_fields(
        EVENT,
        "txn_id",
        "event_time",
        "customer_id",
        "merchant_id",
        "channel",
        "amount",
        "is_fraud",
    ),
    event_date=DATE,
)
SILVER_BY_LOAD = schema(SILVER, load_no=INT)

# Quarantine tables
REJECTED_LINES = schema(
    LINE_PROVENANCE, line_text=STRING, reason=STRING, field_name=STRING
)
REJECTED_MESSAGES = schema(MESSAGES, status=STRING)
REJECTED_ARRIVALS = schema(
    ARRIVALS, reason=STRING, kept_record_id=LONG, differing_fields=STRING
)

# Gold
MODEL_INPUTS = schema(
    log_amount=DOUBLE,
    vel_customer_5m=LONG,
    sum_customer_60m=MONEY,
    z_amount_customer=DOUBLE,
    geo_distance=DOUBLE,
    geo_speed=DOUBLE,
    merchant_fraud_rate=DOUBLE,
    new_device=INT,
    odd_hour=INT,
)
FEATURE_KEYS = select_fields(EVENT, "txn_id", "customer_id", "event_time")
FEATURES = schema(FEATURE_KEYS, MODEL_INPUTS)
FEATURE_SOURCES = schema(
    FEATURE_KEYS,
    select_fields(
        EVENT, "merchant_id", "amount", "lat", "lon", "device_id", "is_fraud"
    ),
)
FEATURES_WITH_SOURCES = schema(FEATURE_SOURCES, MODEL_INPUTS, event_week=DATE)
ALERTS = schema(
    alert_id=STRING,
    txn_id=STRING,
    customer_id=STRING,
    alert_time=TIMESTAMP,
    probability=DOUBLE,
    risk_level=STRING,
)
ALERTS_BY_ORIGIN = schema(ALERTS, origin=STRING)
INDICATORS = schema(
    event_date=DATE, true_positives=LONG, false_positives=LONG, false_negatives=LONG
)
