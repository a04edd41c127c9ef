"""Build a shard's enhanced suffix array and find its maximal repeats (Abouelhoda et al., 2004)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from mailsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    expand_ranges,
    to_byte_buffer,
)

_ROW_BATCH_SIZE = 20_000
_OCCURRENCE_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each identified by a `string` index and an `offset` within that string.

    `shared[i]` is the longest common prefix (LCP) length of suffixes `i` and `i - 1`.
    `preceding[i]` is the byte before suffix `i`, or a unique sentinel at the start of a string.
    """

    string: np.ndarray
    offset: np.ndarray
    shared: np.ndarray
    preceding: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """A batch of repeats and their occurrences.

    Repeat `r` is `lengths[r]` bytes long and is a prefix of `suffixes[bounds[r]:bounds[r + 1]]`.
    """

    lengths: np.ndarray
    bounds: np.ndarray
    suffixes: np.ndarray


def build_suffix_array(
    strings: pa.Array, has_duplicates: np.ndarray, min_length: int
) -> SuffixArray:
    """Build a suffix array over suffixes of at least `min_length` bytes. Strings must be short.

    A string flagged in `has_duplicates` represents several identical strings and gets a second
    entry. Its proper suffixes are not added again, since those matches all extend to the left.
    """
    data, bounds = to_byte_buffer(strings)
    sizes = np.diff(bounds)
    width = int(sizes.max())
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = data
    suffix_windows = sliding_window_view(padded, width, axis=1)

    counts = sizes - min_length + 1 + has_duplicates
    string_idx = parent_indices(sizes_to_offsets(counts))
    offset = np.maximum(expand_ranges(-has_duplicates.astype(np.int64), counts), 0)
    # Sort by length first so that padding sorts before real zero bytes.
    order = np.argsort((sizes[string_idx] - offset).astype(np.uint16), kind="stable")
    sort_keys = (
        suffix_windows[string_idx[order], offset[order]].view(f"S{width}").ravel()
    )
    order = order[np.argsort(sort_keys, kind="stable")]
    string_idx = string_idx[order]
    offset = offset[order]

    lengths = sizes[string_idx] - offset
    lcp = np.zeros(len(order), np.int64)
    for start in range(0, len(order) - 1, _ROW_BATCH_SIZE):
        batch_slice = slice(start, start + _ROW_BATCH_SIZE + 1)
        rows = suffix_windows[string_idx[batch_slice], offset[batch_slice]]
        mismatches = rows[1:] != rows[:-1]
        lcp[batch_slice][1:] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
    lcp[1:] = np.minimum(lcp[1:], np.minimum(lengths[1:], lengths[:-1]))
    preceding = np.where(
        offset > 0, padded[string_idx, offset - 1], -1 - np.arange(len(order))
    )
    return SuffixArray(string_idx, offset, lcp, preceding)


def find_maximal_repeats(suffixes: SuffixArray, min_length: int) -> Iterator[Repeats]:
    """Yield batches of maximal repeats of at least `min_length` bytes.

    The common prefix of an LCP interval is always right-maximal. It is also left-maximal if the
    interval is left-diverse, meaning its suffixes are not all preceded by the same byte.
    """
    meets_min_length = suffixes.shared >= min_length
    left_mismatches = meets_min_length & (
        suffixes.preceding != np.roll(suffixes.preceding, 1)
    )
    # Skip top-level intervals whose suffixes all have the same preceding byte.
    top_level_ids = np.cumsum(~meets_min_length)
    is_candidate = (
        meets_min_length
        & (np.bincount(top_level_ids, left_mismatches) > 0)[top_level_ids]
    )
    intervals = _iter_lcp_intervals(np.where(is_candidate, suffixes.shared, 0))
    lengths, starts, stops = np.array(list(intervals), np.int64).reshape(-1, 3).T

    cumulative_mismatches = np.cumsum(left_mismatches)
    is_left_diverse = cumulative_mismatches[stops - 1] > cumulative_mismatches[starts]
    lengths, starts, sizes = (
        lengths[is_left_diverse],
        starts[is_left_diverse],
        (stops - starts)[is_left_diverse],
    )
    for batch_slice in chunk_slices(sizes_to_offsets(sizes), _OCCURRENCE_BATCH_SIZE):
        yield Repeats(
            lengths[batch_slice],
            sizes_to_offsets(sizes[batch_slice]),
            expand_ranges(starts[batch_slice], sizes[batch_slice]),
        )


def _iter_lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start, stop) for each node of the LCP interval tree in post-order."""
    lcp = np.append(lcp, 0)
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    stack = [(0, 0)]
    for rank, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        start = rank - 1
        while length < stack[-1][0]:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, rank
        if length > stack[-1][0]:
            stack.append((length, start))
