"""Card payment event definition: fields, logical types and wire schema versions.

JSON validation, Avro encoding and the table schemas are all derived from this definition.
"""

import json
from typing import Literal, NamedTuple

CHANNELS = ("POS", "ECOMMERCE", "APP_MOVIL")
LAST_EVENT_MS = 253_402_300_799_999  # the end of the year 9999
MAX_CENTS = 999_999_999_999  # the maximum decimal(12,2) value, in cents

FieldKind = Literal["text", "instant", "channel", "money", "int", "flag", "degrees"]


class Field(NamedTuple):
    """An event field. If missing, it is null when ``optional`` and false when ``defaults_to_false``."""

    name: str
    kind: FieldKind
    optional: bool = False
    defaults_to_false: bool = False

    @property
    def required(self) -> bool:
        return not (self.optional or self.defaults_to_false)

    @property
    def column(self) -> str:
        """The table column name. Epoch milliseconds are stored as the ``event_time`` timestamp."""
        return "event_time" if self.kind == "instant" else self.name


FIELDS = (
    Field("txn_id", "text"),
    Field("event_ms", "instant"),
    Field("customer_id", "text"),
    Field("merchant_id", "text"),
    Field("terminal_id", "text", optional=True),
    Field("channel", "channel"),
    Field("card_hash", "text"),
    Field("amount", "money"),
    Field("currency", "text"),
    Field("mcc", "int"),
    Field("card_present", "flag"),
    Field("country", "text"),
    Field("lat", "degrees", optional=True),
    Field("lon", "degrees", optional=True),
    Field("device_id", "text", optional=True),
    Field("source_ip", "text", optional=True),
    Field("is_fraud", "flag", defaults_to_false=True),
)

# Fields by schema ID. Version 1 has no fields after the coordinates.
FIELDS_BY_VERSION = {1: FIELDS[:14], 2: FIELDS}
CURRENT_VERSION = 2

# Aliases for producers whose exports use Spanish field names.
SPANISH_FIELD_ALIASES = {
    "txn_id": "id_transaccion",
    "event_ms": "timestamp_evento",
    "customer_id": "id_cliente",
    "merchant_id": "id_comercio",
    "terminal_id": "id_terminal",
    "channel": "canal",
    "card_hash": "hash_tarjeta",
    "amount": "monto",
    "currency": "moneda",
    "mcc": "mcc",
    "card_present": "tarjeta_presente",
    "country": "pais",
    "lat": "latitud",
    "lon": "longitud",
    "device_id": "id_dispositivo",
    "source_ip": "ip_origen",
    "is_fraud": "es_fraude",
}

_AVRO_TYPES = {
    "text": "string",
    "instant": {"type": "long", "logicalType": "timestamp-millis"},
    "channel": {"type": "enum", "name": "Channel", "symbols": CHANNELS},
    "money": {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2},
    "int": "int",
    "flag": "boolean",
    "degrees": "double",
}


def avro_schema(version: int = CURRENT_VERSION) -> str:
    """Return a version's Avro schema as JSON, for a schema registry or for other consumers of the topic."""

    def to_avro_field(field: Field) -> dict:
        avro_field = {"name": field.name, "type": _AVRO_TYPES[field.kind]}
        if field.optional:
            return avro_field | {"type": ["null", avro_field["type"]], "default": None}
        return (
            avro_field | {"default": False} if field.defaults_to_false else avro_field
        )

    fields = [to_avro_field(field) for field in FIELDS_BY_VERSION[version]]
    return json.dumps(
        {
            "type": "record",
            "name": "CardPayment",
            "namespace": "tillwatch",
            "fields": fields,
        }
    )
