"""Parquet files clustered by key hash, so that point lookups scan only a few row groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, xxhash64

BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 1 << 16
_SLOTS_PER_BUCKET = 1 << 10

# Maximum number of buckets in an IN filter. Above this, almost no row groups could be skipped.
_MOST_NAMED = 4_096

_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{BUCKET_COLUMN}": "true",
    f"parquet.bloom.filter.expected.ndv#{BUCKET_COLUMN}": "8192",
}


def bucketed_writer(
    df: DataFrame, key: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that adds :data:`BUCKET_COLUMN`, range-partitions by it and enables its Bloom filter."""
    sort_cols = [*partition_by, BUCKET_COLUMN]
    # Salt with the full row hash so that a hot key can span several files.
    ranged_df = df.withColumn(BUCKET_COLUMN, _bucket_id(key)).repartitionByRange(
        *sort_cols, F.hash(*df.columns)
    )
    return ranged_df.sortWithinPartitions(*sort_cols, key).write.options(
        **_BLOOM_FILTER_OPTIONS
    )


def filter_matching_buckets(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows that may match the keys in ``keys_df``, using Parquet predicate pushdown."""
    bucket_ids = (
        keys_df.select(_bucket_id(key))
        .distinct()
        .limit(_MOST_NAMED + 1)
        .toArrow()
        .column(0)
        .to_pylist()
    )
    if len(bucket_ids) > _MOST_NAMED:
        return stored_df.drop(BUCKET_COLUMN)
    matched_df = stored_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    )
    # Files from other writers have null buckets. Use a union, since an OR predicate would defeat the Bloom filter.
    return matched_df.union(stored_df.filter(isnull(BUCKET_COLUMN))).drop(BUCKET_COLUMN)


def slot_id(key: Column) -> Column:
    """Hash a key to a slot within its bucket. :func:`filter_matching_buckets` keeps all keys of a slot or none."""
    return pmod(xxhash64(key), lit(_NUM_BUCKETS * _SLOTS_PER_BUCKET)).cast("int")


def _bucket_id(key: str) -> Column:
    return pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")
