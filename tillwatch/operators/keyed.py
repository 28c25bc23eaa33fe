"""Deduplication and joins on potentially skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, row_number

from tillwatch.operators.sieve import Sieve, key_hash
from tillwatch.sources.scratch import materialize

_MOST_BROADCAST_ROWS = 1_000_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``.

    Spark applies a rank-one filter on both sides of the shuffle, so each key shuffles at most one row per
    input partition however many duplicates it has. Unlike an aggregate over a struct, this form still
    allows column pruning at the scan.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_per_key_low_shuffle(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, but shuffle only a hash for rows whose key is unique.

    ``rows`` is scanned twice here and again on each use of the result, so it should be materialized. The result also
    reads intermediate tables.
    """
    duplicate_hashes_df = materialize(
        rows.groupBy(key_hash(key)).count().filter("count > 1").drop("count")
    )
    bloom_filter = Sieve(key, duplicate_hashes_df, duplicate_hashes_df.count())
    return bloom_filter.others(rows).unionByName(
        materialize(first_per_key(bloom_filter.candidates(rows), key, order))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per join key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise splits
    the hot keys of ``rows`` across tasks. Skew handling only applies to a join directly above two shuffles.
    An aggregate already partitioned by the join key would prevent that, so it is rebalanced first.
    """
    return rows.join(lookup_df.hint("rebalance"), key, how)


def materialized_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join like :func:`lookup_join`, but materialize and count a narrow aggregate first, and broadcast it if small.

    AQE would only switch to a broadcast join after it had already shuffled ``rows``.
    """
    materialized_df = materialize(lookup_df)
    if materialized_df.count() > _MOST_BROADCAST_ROWS:
        return lookup_join(rows, materialized_df, key)
    return rows.join(broadcast(materialized_df), key, "left")


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(rows, other_df.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. ``rows`` must be unique by ``key``.

    A plain anti join would shuffle all existing data to check a few new rows, as Spark can only broadcast
    its right side. Semi-joining on the new keys first lets Spark broadcast those if they are small enough.
    """
    matched_keys_df = existing_df.select(*key).join(
        rows.select(*key), list(key), "left_semi"
    )
    return rows.join(matched_keys_df, list(key), "left_anti")


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or state.

    Streaming deduplication has no map-side step of its own; this one prevents a burst of duplicates from
    overloading a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    return rows.mapInArrow(deduplicate_batches, rows.schema)
