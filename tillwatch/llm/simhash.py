"""Near-duplicate detection using SimHash fingerprints and Gray-code-ordered indexes.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints within Hamming
distance ``d`` match in at least one of any ``d + 1`` disjoint bands, so Spark buckets them by band value and assigns
the buckets to cells. Oversized buckets are split recursively on the remaining bits, which bounds cell size without
missing a match. Each cell is searched with a :class:`~tillwatch.llm.gray_index.GrayIndex` and emits its local
components rather than all matching pairs. Distributed connected components then merges them across cells.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import make_arrow_udf
from tillwatch.llm.frames import broadcast_if_small, sanitize_text
from tillwatch.llm.gray_index import GrayIndex
from tillwatch.operators.graph import connected_components
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.sources.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: the shingle size in words and the maximum Hamming distance between near-duplicates.

    The other two fields only affect performance: ``cell_size`` is the target number of fingerprints per cell, and
    ``max_bucket`` is the bucket size above which a bucket is split further.
    """

    shingle_words: int = 3
    max_distance: int = 2
    cell_size: int = 2_048
    max_bucket: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _BITS:
            raise ValueError(
                "A shingle needs a word, and the distance must lie between 0 and 63."
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the SimHash of the full text as a long: the bits set in over half of its shingles' XXH64 hashes.

        ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than the shingle size
        is treated as a single shingle. A text that is null or has no words gets fingerprint 0.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            fingerprint_bytes = b"".join(
                map(self._majority_bits, texts.cast(pa.binary()).to_pylist())
            )
            return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

        return make_arrow_udf(compute_fingerprints, "long")(sanitize_text(text))

    def _majority_bits(self, text: bytes) -> bytes:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_components(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row. Empty input gives an empty result.

    The fingerprint is formatted as 16 hex digits. The component id is the minimum ``doc_id`` in the row's connected
    component, including its own. Texts with no words are matched like any other, and duplicate rows are preserved.
    Rows with null ids are matched too; the component id is null only if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash.fingerprint().alias("fingerprint"))
    )
    components = _min_per_component(fingerprints, "doc_id", simhash)
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), _BITS // 4, "0").alias("fingerprint"),
        col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate component, with all columns unchanged.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the text, and exact
    duplicates are reduced to a single row.
    """
    doc_id = col("doc_id")
    row_key = struct(
        doc_id.isNull().alias("lacks_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )
    keyed_rows = docs.select(struct("*").alias("row"), row_key.alias("identity"))
    fingerprints = materialize(
        docs.select(
            row_key.alias("identity"), simhash.fingerprint().alias("fingerprint")
        )
    )
    key_counts = fingerprints.groupBy("identity", "fingerprint").count()
    with_min_key = lookup_join(
        key_counts, _min_per_component(fingerprints, "identity", simhash), "fingerprint"
    )
    is_canonical = col("identity") == col("smallest")
    duplicate_keys = materialize(
        with_min_key.filter(~is_canonical | (col("count") > 1)).select(
            "identity", is_canonical.alias("stays")
        )
    )

    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = keyed_rows.join(
            broadcast_if_small(tied_keys), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["identity"], ["row.text"])
        )
    return deduplicated.select("row.*")


def _min_per_component(
    fingerprints: DataFrame, column: str, simhash: SimHashConfig
) -> DataFrame:
    """Return ``(fingerprint, smallest)``: the minimum of ``column`` in each distinct fingerprint's component."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("smallest"))
    )

    def find_local_components(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
        roots = index.linked_roots(simhash.max_distance)
        members = index.fingerprints.view(np.int64)
        has_match = np.bincount(roots)[roots] > 1
        return pa.table(
            {"member": members[has_match], "hub": members[roots[has_match]]}
        )

    edges = materialize(
        _assign_candidate_cells(distinct_fingerprints, simhash)
        .groupBy("cell")
        .applyInArrow(find_local_components, "member long, hub long")
    )
    roots = connected_components(edges).withColumnRenamed("member", "fingerprint")
    with_root = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_per_root = with_root.groupBy("root").agg(F.min("smallest").alias("smallest"))
    return lookup_join(with_root.drop("smallest"), min_per_root, "root").drop("root")


def _assign_candidate_cells(
    distinct_fingerprints: DataFrame, simhash: SimHashConfig
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that any two fingerprints within ``max_distance`` share a cell.

    A bucket holds the fingerprints that have the same ``value`` under a ``mask``. Small buckets share cells.
    """
    num_bands = simhash.max_distance + 1
    # A bucket above this size has at least one unmasked bit per band, so splitting always makes progress.
    max_bucket_size = max(simhash.max_bucket, 2**simhash.max_distance)
    pending, masks, bucketed_dfs = (
        distinct_fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = create_map(
            *(
                entry
                for mask in masks
                for entry in (
                    _signed_long_literal(mask),
                    _refine_masks(mask, num_bands),
                )
            )
        )
        entries = pending.select(
            "fingerprint", explode(refined_masks[col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "value", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = materialize(
            entries.groupBy("mask", "value")
            .count()
            .filter(col("count") > max_bucket_size)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        bucketed_dfs.append(
            entries.join(oversized, ["mask", "value"], "left_anti")
            if masks
            else entries
        )
        if masks:
            pending = materialize(
                entries.join(oversized, ["mask", "value"], "left_semi")
            )
    num_cells = max(
        1, math.ceil(distinct_fingerprints.count() * num_bands / simhash.cell_size)
    )
    cell = pmod(xxhash64("mask", "value"), lit(num_cells))
    return reduce(DataFrame.unionByName, bucketed_dfs).select(
        cell.alias("cell"), "fingerprint"
    )


def _refine_masks(mask: int, num_bands: int) -> Column:
    """Split the unmasked bits into bands and return an array of ``mask`` combined with each band."""
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return array(
        *(
            _signed_long_literal(
                mask | sum(1 << bit for bit in free_bits[band::num_bands])
            )
            for band in range(num_bands)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    """Return the low 64 bits of an integer as a signed long literal."""
    return lit((bits + 2 ** (_BITS - 1)) % 2**_BITS - 2 ** (_BITS - 1)).cast("long")
