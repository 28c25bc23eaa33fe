"""The raw-events topic, backed by Kafka or by a directory that emulates it.

Both backends return rows of :data:`tillwatch.schemas.MESSAGES`, so every consumer runs on either. Both
record the source line of each message, which makes publishing idempotent.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
)

from tillwatch import schemas
from tillwatch.sources.exports import IngestionLedger
from tillwatch.sources.replay import OrderedParquetLog

NUM_PARTITIONS = 6
MESSAGES_PER_BATCH = 2_000

_ORIGIN_HEADER = "origin"
_MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one subdirectory per partition."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._folder.read().select(*schemas.MESSAGES.names)

    def stream(self) -> DataFrame:
        """Stream messages from the beginning, preserving order within each partition.

        By default a batch reads one file per core, and at least one per partition so none falls behind a watermark.
        """
        max_files = self.files_per_batch or max(
            self.spark.sparkContext.defaultParallelism, NUM_PARTITIONS
        )
        return self._folder.stream(max_files).select(*schemas.MESSAGES.names)

    def origins(self) -> DataFrame:
        """Return the provenance of every published message."""
        return self._folder.read().select(*schemas.LINE_PROVENANCE.names)

    def open_ledger(self) -> IngestionLedger:
        """Return the ingestion ledger of published files, creating the topic if it does not exist."""
        self._folder.create()
        return IngestionLedger(self.spark, self.path)

    def publish(self, outgoing: DataFrame) -> None:
        """Append rows of ``message_key``, ``message_value`` and their provenance, ordered by ``sequence``."""
        self._folder.create()
        messages = outgoing.withColumns(
            {
                "message_id": col("sequence")
                + (self.read().agg(F.max("message_id")).first()[0] or 0),
                "topic_partition": pmod(F.hash("message_key"), lit(NUM_PARTITIONS)),
                "arrived_at": current_timestamp(),
            }
        )
        self._folder.append(messages, ["message_id"])

    @property
    def _folder(self) -> OrderedParquetLog:
        log_schema = schemas.schema(schemas.MESSAGES, schemas.LINE_PROVENANCE)
        return OrderedParquetLog(self.spark, self.path, log_schema, ["topic_partition"])


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = MESSAGES_PER_BATCH

    @property
    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    @property
    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.linger.ms": "5",
        }

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.consumer_options)
        )

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, limited to ``messages_per_batch`` per micro-batch."""
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return from_kafka_records(reader.load(format="kafka", **self.consumer_options))

    def origins(self) -> DataFrame:
        """Return the provenance of every retained message that has an origin header."""
        return extract_kafka_origins(
            self.spark.read.load(
                format="kafka", includeHeaders=True, **self.consumer_options
            )
        )

    def open_ledger(self) -> None:
        """Return None: Kafka has no ingestion ledger, so retained messages are the only record of published files."""

    def publish(self, outgoing: DataFrame) -> None:
        """Publish rows of ``message_key``, ``message_value`` and their provenance, ordered by ``sequence`` per key.

        Spark's Kafka sink is not transactional, so a task that fails partway resends some messages
        within the same run. The silver layer drops these like any other duplicate.
        """
        to_kafka_records(outgoing).write.save(format="kafka", **self.producer_options)


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> Topic:
    """Open a topic at ``kafka://host:port/name`` or a path. ``batch_limit`` counts messages or files respectively."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), batch_limit or MESSAGES_PER_BATCH
        )
    return FolderTopic(spark, address, batch_limit)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, with a unique id that increases within each partition."""
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
    )


def to_kafka_records(outgoing: DataFrame) -> DataFrame:
    """Convert outgoing messages to Kafka sink records, with their provenance in a header.

    Per-key ordering is only guaranteed within a single producer, so rows are repartitioned by key.
    """
    origin = to_json(struct(*schemas.LINE_PROVENANCE.names)).cast("binary")
    header = struct(lit(_ORIGIN_HEADER).alias("key"), origin.alias("value"))
    ordered = outgoing.repartition("message_key").sortWithinPartitions("sequence")
    return ordered.select(
        col("message_key").alias("key"),
        col("message_value").alias("value"),
        array(header).alias("headers"),
    )


def extract_kafka_origins(records: DataFrame) -> DataFrame:
    """Parse provenance from the origin headers written by :func:`to_kafka_records`."""
    headers = records.select(inline("headers")).filter(col("key") == _ORIGIN_HEADER)
    origin = from_json(col("value").cast("string"), schemas.LINE_PROVENANCE)
    return headers.select(origin.alias("origin")).select("origin.*")
