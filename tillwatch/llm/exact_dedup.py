"""Exact deduplication using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each
duplicate group keeps the text with the most code points, breaking ties by smallest id with nulls last.
If rows tie on both, exactly one is kept.

The first pass groups by a 128-bit hash to avoid shuffling text. Only rows that share a hash are read
again and grouped by their actual bytes, which rules out hash collisions. Both passes use map-side
aggregation, so even a text that makes up a third of the corpus enters that comparison only once per task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillwatch.llm.frames import broadcast_if_small
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the MD5 digest, the default content hash. It need not be secure, since bytes are compared afterwards."""
    return unhex(md5(content))


def mark_duplicates(
    docs_df: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row. Empty input yields no rows.

    ``keep_id`` is the id of the retained row, and the digest is computed on the text with whitespace removed.
    """
    keyed_df = _with_dedup_keys(docs_df, content_hash)
    # The serial number breaks ties between identical rows. It is materialized to stay stable across reads and retries.
    sort_key = (
        col("claim").withField("serial", monotonically_increasing_id()).alias("claim")
    )
    digest = sha2("content", 256).alias("text_sha256")
    hashes_df = materialize(keyed_df.select("id_key", "hash", sort_key, digest))

    contents_df = (
        keyed_df.join(_duplicate_candidates(hashes_df), "id_key", "left_semi")
        .select("hash", "content")
        .distinct()
    )
    collisions_df = materialize(_duplicate_hashes(contents_df))
    if collisions_df.isEmpty():
        return _mark_duplicates_by_key(hashes_df, ["hash"])
    colliding_rows_df = materialize(
        keyed_df.join(collisions_df, "hash", "left_semi").select(
            "hash", "content", sort_key, digest
        )
    )
    collision_free_df = hashes_df.join(collisions_df, "hash", "left_anti")
    return _mark_duplicates_by_key(collision_free_df, ["hash"]).unionByName(
        _mark_duplicates_by_key(colliding_rows_df, ["hash", "content"])
    )


def drop_duplicates(
    docs_df: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the deduplicated rows with all original columns unchanged."""
    keyed_df = _with_dedup_keys(docs_df, content_hash)
    candidates_df = _duplicate_candidates(
        materialize(keyed_df.select("id_key", "hash"))
    )
    deduplicated_df = first_per_key(
        keyed_df.join(candidates_df, "id_key", "left_semi"),
        ["hash", "content"],
        ["claim", "row.text"],
    )
    return (
        keyed_df.join(candidates_df, "id_key", "left_anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _with_dedup_keys(docs_df: DataFrame, content_hash: ContentHash) -> DataFrame:
    """Wrap each row in a struct and add its deduplication keys. Each group keeps its smallest ``claim``."""
    text = coalesce("text", lit(""))
    doc_id = col("doc_id")
    # Literal replacements operate on the UTF-8 bytes, so chaining them is faster than a single regex.
    content = reduce(
        lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, text
    ).cast("binary")
    sort_key = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
    )
    return docs_df.select(
        struct("*").alias("row"),
        doc_id,
        xxhash64(doc_id).alias("id_key"),
        content.alias("content"),
        sort_key.alias("claim"),
    ).withColumn("hash", content_hash(col("content")))


def _mark_duplicates_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Build the :func:`mark_duplicates` output for materialized rows whose keys match if and only if their texts do."""
    groups_df = df.groupBy(*key_columns).agg(
        F.min("claim").alias("best"), count("*").alias("group_size")
    )
    min_sort_key = coalesce("best", "claim")
    return lookup_join(df, groups_df.filter("group_size > 1"), key_columns).select(
        "claim.doc_id",
        min_sort_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("claim.serial") == min_sort_key["serial"]).alias("kept"),
        "text_sha256",
    )


def _duplicate_candidates(hashes_df: DataFrame) -> DataFrame:
    """Return the id keys of rows that share a hash. An unrelated row with the same key only adds a comparison."""
    candidates_df = lookup_join(
        hashes_df, _duplicate_hashes(hashes_df), "hash", "left_semi"
    )
    return broadcast_if_small(materialize(candidates_df.select("id_key").distinct()))


def _duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1").select("hash")
