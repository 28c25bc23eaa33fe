"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)
from tillwatch.llm.gray_index import GrayIndex, gray_rank
from tillwatch.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)


def perturb_text(text: str, seed: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(rng.randint(1, 3)):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + seed, perturb_text(prose(seed % 3, 500), seed)) for seed in range(150)),
]


def fingerprint(text: str | None, shingle_size: int) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    """Return the set of indices in each fingerprint's connected component."""
    components = [{index} for index in range(len(fingerprints))]
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            fingerprints[i] ^ fingerprints[j]
        ).bit_count() <= max_distance and components[i] is not components[j]:
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def expected_rows(config: SimHashConfig) -> list[tuple]:
    fingerprints = [fingerprint(text, config.shingle_words) for _, text in ROWS]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min({ROWS[index][0] for index in members} - {None}, default=None),
            min(members),
        )
        for (doc_id, _), fp, members in zip(
            ROWS, fingerprints, connected_components(fingerprints, config.max_distance)
        )
    ]


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(shingle_words=2, max_distance=1, cell_size=8, max_bucket=12),
    ],
)
def test_components_match_brute_force_regardless_of_bucket_splitting(spark, simhash):
    components_df = find_near_duplicate_components(
        create_documents_df(spark, ROWS), simhash
    )
    expected = expected_rows(simhash)
    assert collect_sorted_tuples(components_df, *components_df.columns) == sort_rows(
        row[:3] for row in expected
    )
    assert len({row[3] for row in expected}) < len({row[1] for row in expected})


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    min_ids = {
        component: min_id for _, _, min_id, component in expected_rows(SimHashConfig())
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "identity") == sort_rows(
        (doc_id, "identity") for doc_id in min_ids.values()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicate_components(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    values = np.arange(256, dtype=np.uint64) << 56
    ordered = values[np.argsort(gray_rank(values))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize(
    ("size", "distance"), [(0, 2), (1, 2), (5, 0), (17, 3), (1_500, 2)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(size, distance):
    rng = random.Random(size)
    centres = [rng.getrandbits(64) for _ in range(1 + size // 30)]
    flip_masks = [
        sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))})
        for _ in range(size)
    ]
    values = [rng.choice(centres) ^ mask for mask in flip_masks]
    index = GrayIndex(np.array(values, np.uint64))
    fingerprints = index.fingerprints.tolist()
    actual = [
        pair
        for later, earlier in index.close_pairs(distance)
        for pair in zip(earlier.tolist(), later.tolist())
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]
    assert sorted(actual) == expected
    assert index.linked_roots(distance).tolist() == [
        min(members) for members in connected_components(fingerprints, distance)
    ]
