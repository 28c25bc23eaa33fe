"""Longest common subsequence (LCS) alignment in linear space."""

import numpy as np


def lcs_indices(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ascending indices in ``source`` of one longest common subsequence of two integer arrays."""
    # Filter out items missing from the other array: they cannot be in the LCS, and they make up most of the input.
    candidates = np.flatnonzero(np.isin(source, target))
    return candidates[
        _hirschberg_align(source[candidates], target[np.isin(target, source)])
    ]


def _hirschberg_align(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Run Hirschberg's algorithm: split where an optimal alignment crosses the middle of ``source``, then recurse."""
    prefix_len = _common_prefix_length(source, target)
    suffix_len = _common_prefix_length(
        source[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    indices = [np.arange(prefix_len), np.arange(len(source) - suffix_len, len(source))]
    source = source[prefix_len : len(source) - suffix_len]
    target = target[prefix_len : len(target) - suffix_len]
    if len(source) == 1 or len(target) <= 1:
        indices.insert(1, prefix_len + np.flatnonzero(np.isin(source, target))[:1])
    elif len(source):
        mid = len(source) // 2
        split_scores = (
            _lcs_lengths(source[:mid], target)
            + _lcs_lengths(source[mid:][::-1], target[::-1])[::-1]
        )
        split = int(split_scores.argmax())
        left = _hirschberg_align(source[:mid], target[:split])
        right = _hirschberg_align(source[mid:], target[split:])
        indices[1:1] = [prefix_len + left, prefix_len + mid + right]
    return np.concatenate(indices)


def _lcs_lengths(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``source`` and each prefix of ``target``."""
    row = np.zeros(len(target) + 1, np.int32)
    for item in source:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (target == item))
        )
    return row


def _common_prefix_length(source: np.ndarray, target: np.ndarray) -> int:
    min_len = min(len(source), len(target))
    return int(np.append(source[:min_len] != target[:min_len], True).argmax())
