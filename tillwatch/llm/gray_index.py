"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Adjacent values in Gray order differ in few bits, so the fingerprints are sorted by Gray rank, and the bits shared by
a group of adjacent nodes are moved into a parent node, level by level. Each bit of a fingerprint is then stored in
exactly one node on its path. A search accumulates the Hamming distance from the root down, and prunes a subtree
once it exceeds the maximum distance.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 512


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected binary Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """An index over unsigned 64-bit fingerprints. ``fingerprints`` holds the distinct values in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.fingerprints = distinct[np.argsort(gray_rank(distinct))]
        # From leaves to root: each node's bit pattern, and a mask of the bits fixed by it but not by an ancestor.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = self.fingerprints
        masks = ~np.zeros_like(distinct)
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), _FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, starts)
            shared_masks = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, starts
            )
            self._levels.append(
                (patterns, masks & ~np.repeat(shared_masks, _FAN_OUT)[: len(masks)])
            )
            patterns, masks = shared_ones, shared_masks
        self._levels.append((patterns, masks))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(later, earlier)`` indices for all pairs that differ in at most ``max_distance`` bits."""
        for batch_start in range(0, len(self.fingerprints), _QUERY_BATCH_SIZE):
            queries = np.arange(
                batch_start,
                min(batch_start + _QUERY_BATCH_SIZE, len(self.fingerprints)),
            )
            nodes = np.zeros_like(queries)
            distances = np.zeros(len(queries), np.uint8)
            for height, (patterns, masks) in reversed(list(enumerate(self._levels))):
                # Only visit subtrees that start before the query, so that each pair is emitted once.
                children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
                paths, branches = np.nonzero(
                    children * _FAN_OUT**height < queries[:, None]
                )
                queries = queries[paths]
                nodes = children[paths, branches]
                differing_bits = (self.fingerprints[queries] ^ patterns[nodes]) & masks[
                    nodes
                ]
                distances = distances[paths] + np.bitwise_count(differing_bits)
                is_close = distances <= max_distance
                queries = queries[is_close]
                nodes = nodes[is_close]
                distances = distances[is_close]
            yield queries, nodes

    def linked_roots(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component, using close pairs as edges."""
        roots = np.arange(len(self.fingerprints))
        for later, earlier in self.close_pairs(max_distance):
            while (roots_differ := roots[later] != roots[earlier]).any():
                later = later[roots_differ]
                earlier = earlier[roots_differ]
                edge_roots = roots[later], roots[earlier]
                np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
                while ((next_roots := roots[roots]) != roots).any():
                    roots = next_roots
        return roots
