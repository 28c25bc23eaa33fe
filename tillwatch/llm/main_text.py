"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages with similar paths on the same host share a template. Each page's lines are therefore aligned with those of
its nearest neighbours by longest common subsequence (LCS), and the shared lines are removed.

Diffing alone has two failure modes, which markup hints correct where available. It misses adverts and comments
that vary between pages, so lines marked as boilerplate are removed even if they are not shared. It would also
remove a sentence that two articles happen to share, so prose marked as article content is always kept.

Only line hashes are shuffled. Pages are ranked with a range-partitioned sort and compared in blocks of consecutive
ranks, so even a host with a third of all pages causes no skew. Pages are deduplicated before ranking and comparison.
"""

from collections.abc import Iterator
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.alignment import lcs_indices
from tillwatch.llm.batches import make_arrow_udf, to_struct_array
from tillwatch.llm.frames import sanitize_text
from tillwatch.llm.html_lines import LineKind, extract_page_lines
from tillwatch.llm.words import to_list_array, lengths_to_offsets, hash_strings
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.sources.scratch import materialize, union_materialized
from tillwatch.sources.tables import create_local_dataframe

NUM_NEIGHBOURS = 2
PAGES_PER_BLOCK = 256

# Captures a URL's host and its path with the query string. Excludes the scheme, credentials and fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_BITS = 33

# Multiplier applied to the search radius on each pass over the pages with unresolved neighbours.
_RADIUS_GROWTH_FACTOR = 16

# Neighbours sort nearest first. An entry with a null ``shared`` is a sentinel for pages outside the search radius.
_NEAREST_SCHEMA = (
    "array<struct<path_gap int, rank_gap long, rank long, shared array<int>>>"
)
_NEAREST_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path_gap": pa.int32(),
            "rank_gap": pa.int64(),
            "rank": pa.int64(),
            "shared": pa.list_(pa.int32()),
        }
    )
)


def extract_main_text(
    pages: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    block_pages: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row, with one line per HTML block.

    A line is removed if it aligns with all of the page's ``num_neighbours`` nearest neighbours across its host.
    Neighbours are chosen by longest common path prefix, then by distance in path and id order. Pages on a host that
    differ only in boilerplate are deduplicated to the first one, and all receive its text. A candidate that matches
    every non-boilerplate line is skipped, and the search continues.

    Null or empty HTML yields empty text, and long pages are not truncated. A page with no host, or the only page on
    its host, is extracted using markup alone. Duplicate rows are all returned, and other columns are ignored.
    """

    def parse_html(documents: pa.Array) -> pa.Array:
        parsed = [extract_page_lines(html) for html in documents.to_pylist()]
        offsets = lengths_to_offsets([len(lines) for lines in parsed])
        texts = pa.array([text for lines in parsed for text, _ in lines], pa.string())
        line_kinds = np.array([kind for lines in parsed for _, kind in lines], np.int8)
        hashes = hash_strings(texts).view(np.int64)
        return to_struct_array(
            lines=to_list_array(texts, offsets),
            standings=to_list_array(line_kinds, offsets),
            hashes=to_list_array(hashes, offsets),
        )

    parse_udf = make_arrow_udf(
        parse_html, "lines array<string>, standings array<tinyint>, hashes array<long>"
    )
    parsed_df = pages.select(
        "page_id",
        "url",
        monotonically_increasing_id().alias("row"),
        parse_udf(sanitize_text("html")).alias("parsed"),
    )
    lines_df = materialize(
        parsed_df.select("page_id", "url", "row", "parsed.*"), compression="zstd"
    )
    hashed_df = _with_content_hash(lines_df)
    shared_df = _find_shared_lines(_rank_by_url(hashed_df), num_neighbours, block_pages)

    # Duplicate pages can differ in boilerplate, so the same line may have a different index in each.
    candidate_indices = _drop_boilerplate(
        transform("standings", lambda _, index: index)
    )
    candidates_df = hashed_df.select(
        "row", "host", "content", candidate_indices.alias("allowed")
    )
    shared_indices = transform("shared", lambda index: col("allowed")[index]).alias(
        "shared"
    )
    deletions_df = materialize(
        lookup_join(candidates_df, shared_df, ["host", "content"], "inner").select(
            "row", shared_indices
        )
    )

    content_indices = array_except(
        candidate_indices, coalesce("shared", array().cast("array<int>"))
    )
    text = array_join(
        transform(content_indices, lambda index: col("lines")[index]), "\n"
    )
    extracted_df = lines_df.join(deletions_df, "row", "left").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _drop_boilerplate(line_values: Column | str) -> Column:
    return F.filter(
        line_values, lambda _, index: col("standings")[index] != int(LineKind.FURNITURE)
    )


def _with_content_hash(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty pages that have a host, with a hash of their non-boilerplate lines as ``content``."""
    host, path = (regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    content_hash = xxhash64(_drop_boilerplate("hashes"), _drop_boilerplate("standings"))
    hashed_df = lines_df.withColumns(
        {"host": lower(host), "path": path, "content": content_hash}
    ).drop("url", "lines")
    return hashed_df.filter((col("host") != "") & (F.size("hashes") > 0))


def _rank_by_url(hashed_df: DataFrame) -> DataFrame:
    """Keep the first page per host and content hash, and assign a consecutive ``rank`` by host, path and id."""
    sort_keys = ["host", "path", "page_id", F.hash("hashes"), "content", "row"]
    deduplicated_df = first_per_key(
        hashed_df, ["host", "content"], sort_keys
    ).repartitionByRange(*sort_keys)
    sorted_df = materialize(
        deduplicated_df.sortWithinPartitions(*sort_keys).withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    partitioned_df = sorted_df.withColumn("range", shiftright("serial", _ROW_BITS))
    sizes = sorted(partitioned_df.groupBy("range").count().collect())
    offsets = zip(
        (partition_id for partition_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
    )
    # Small enough to broadcast: there is one row per sort partition.
    offsets_df = broadcast(
        create_local_dataframe(
            hashed_df.sparkSession,
            offsets,
            StructType.fromDDL("range long, first long"),
        )
    )
    return partitioned_df.join(offsets_df, "range").withColumn(
        "rank", col("first") + col("serial") % (1 << _ROW_BITS)
    )


def _find_shared_lines(
    ranked_df: DataFrame, num_neighbours: int, block_pages: int
) -> DataFrame:
    """Return ``(host, content, shared)`` for each page that shares undecided lines with all its neighbours.

    Line indices exclude boilerplate. The search radius grows for as long as a neighbour could lie outside it.
    """
    is_unresolved = exists("nearest", lambda neighbour: neighbour["shared"].isNull())
    radius = num_neighbours
    results = [
        materialize(
            _find_nearest(
                _with_neighbours(ranked_df, radius, block_pages), num_neighbours, radius
            )
        )
    ]
    while not (unresolved_df := results[-1].filter(is_unresolved)).isEmpty():
        radius *= _RADIUS_GROWTH_FACTOR
        query_df = ranked_df.join(unresolved_df, ["host", "content"], "left_semi")
        results.append(
            materialize(
                _find_nearest_within_radius(
                    query_df, ranked_df, num_neighbours, radius, block_pages
                )
            )
        )

    shared_indices = aggregate(
        "nearest.shared", get("nearest.shared", 0), lambda a, b: array_intersect(a, b)
    )
    resolved_df = (
        union_materialized(results)
        .filter(~is_unresolved)
        .select("host", "content", shared_indices.alias("shared"))
    )
    return resolved_df.filter(F.size("shared") > 0)


def _replicate_to_blocks(
    ranked_df: DataFrame, radius: int, block_pages: int
) -> DataFrame:
    """Replicate each page to every ``block`` that contains a rank within ``radius`` of its own."""
    first_block, last_block = (
        floor((col("rank") + shift) / block_pages) for shift in (-radius, radius)
    )
    return ranked_df.withColumn(
        "block", explode(sequence(greatest(first_block, lit(0)), last_block))
    )


def _with_neighbours(ranked_df: DataFrame, radius: int, block_pages: int) -> DataFrame:
    """Collect the pages within ``radius`` of each page into ``around``. Intended for a small radius."""
    neighbour_window = (
        Window.partitionBy("block", "host").orderBy("rank").rowsBetween(-radius, radius)
    )
    # A page near a block boundary is replicated to the adjacent block, where it serves only as a neighbour.
    return (
        _replicate_to_blocks(ranked_df, radius, block_pages)
        .withColumn(
            "around",
            collect_list(struct("rank", "path", "hashes")).over(neighbour_window),
        )
        .filter(col("block") == floor(col("rank") / block_pages))
    )


def _find_nearest_within_radius(
    query_df: DataFrame,
    ranked_df: DataFrame,
    num_neighbours: int,
    radius: int,
    block_pages: int,
) -> DataFrame:
    """Run :func:`_find_nearest` for any radius. Pairwise comparison distributes a page's search across many tasks."""
    candidate = array(struct("rank", "path", "hashes")).alias("around")
    candidates_df = _replicate_to_blocks(ranked_df, 0, block_pages).select(
        "host", "block", col("rank").alias("other"), candidate
    )
    pairs_df = _replicate_to_blocks(query_df, radius, block_pages).join(
        candidates_df, ["host", "block"]
    )
    matches_df = _find_nearest(
        pairs_df.filter(F.abs(col("other") - col("rank")) <= radius),
        num_neighbours,
        radius,
    )
    distance_window = Window.partitionBy("host", "content").orderBy(
        "one.path_gap", "one.rank_gap", "one.rank"
    )
    return (
        matches_df.select("host", "content", explode("nearest").alias("one"))
        .withColumn("choice", row_number().over(distance_window))
        .filter(col("choice") <= num_neighbours)
        .groupBy("host", "content")
        .agg(collect_list("one").alias("nearest"))
    )


def _find_nearest(
    candidates_df: DataFrame, num_neighbours: int, radius: int
) -> DataFrame:
    """Return ``(host, content, nearest)`` with each page's nearest neighbours among the candidates in ``around``."""

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = [
                _nearest_for_page(page.as_py(), num_neighbours, radius)
                for page in batch.to_struct_array()
            ]
            yield batch.select(["host", "content"]).append_column(
                "nearest", pa.array(nearest, _NEAREST_ARROW_TYPE)
            )

    # Diffing only removes undecided lines, so a page without any can be a neighbour but needs none itself.
    undecided_df = candidates_df.filter(
        array_contains("standings", int(LineKind.UNDECIDED))
    )
    pages_df = undecided_df.select(
        "host", "content", "rank", "path", "hashes", "standings", "around"
    )
    return pages_df.mapInArrow(
        diff_pages, f"host string, content long, nearest {_NEAREST_SCHEMA}"
    )


def _nearest_for_page(page: dict, num_neighbours: int, radius: int) -> list[tuple]:
    candidates = []
    for other in page["around"]:
        path_gap = -len(commonprefix([page["path"], other["path"]]))
        rank_gap = abs(other["rank"] - page["rank"])
        if rank_gap:
            candidates.append((path_gap, rank_gap, other["rank"], other["hashes"]))
        # Paths are sorted, so no page outside the radius has a longer common prefix than the page at its boundary.
        if rank_gap == radius:
            candidates.append((path_gap, rank_gap + 1, other["rank"], None))

    hashes = np.array(page["hashes"])
    line_kinds = np.array(page["standings"])
    text_indices = np.flatnonzero(line_kinds != LineKind.FURNITURE)
    nearest: list[tuple] = []
    for *distance, other_hashes in sorted(candidates):
        if len(nearest) == num_neighbours:
            break
        if other_hashes is None:
            nearest.append((*distance, None))
        elif not (
            is_aligned := np.isin(
                text_indices, lcs_indices(hashes, np.array(other_hashes))
            )
        ).all():
            nearest.append(
                (
                    *distance,
                    np.flatnonzero(
                        is_aligned & (line_kinds[text_indices] == LineKind.UNDECIDED)
                    ).tolist(),
                )
            )
    return nearest
