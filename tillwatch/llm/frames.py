"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from tillwatch.functions.sampling import deterministic_uniform
from tillwatch.operators.keyed import semi_join
from tillwatch.sources.scratch import materialize

# At the default row limit, a table with a few fixed-width columns takes tens of megabytes.
BROADCAST_ROWS_KEY = "spark.tillwatch.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized text, to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame if it is small; otherwise its join shuffles.

    Spark's auto-broadcast threshold is too conservative when the other side holds full document texts.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(_DEFAULT_BROADCAST_ROWS))
    )
    return broadcast(df) if df.count() <= max_rows else df


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for documents with a 0 or 1 in ``labels[label_col]``, cast to boolean.

    Labels are capped at ``max_labels`` by :func:`training_sample`. The sample is drawn before joining the texts and
    is broadcast, so no text is shuffled.
    """
    texts = select_texts(docs)
    non_null_labels = labels.filter(col(label_col).isNotNull()).select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    )
    matched_labels = materialize(semi_join(non_null_labels, texts, "doc_id"))
    return texts.join(broadcast(training_sample(matched_labels, max_labels)), "doc_id")


def training_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of their values, so partitioning and retries don't affect the result."""
    hashed_df = df.withColumn(
        "draw", deterministic_uniform(struct(*df.columns), "training sample")
    )
    return (
        hashed_df.filter(col("draw") < max_rows / max(1, df.count()))
        .orderBy("draw")
        .limit(max_rows)
        .drop("draw")
    )
