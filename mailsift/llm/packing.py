"""Pack small integer rows into binary cells to reduce shuffle overhead.

Shuffling a Spark row of two word ids costs about 15 bytes and a microsecond. Packing all rows with
the same source block and target shard into one cell reduces this to about 4 bytes per row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from mailsift.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer


def pack(rows: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Varint-encode an int64 matrix as one cell, or as one cell per row range in `bounds`."""
    bounds = np.array([0, len(rows)]) if bounds is None else bounds
    values = rows.ravel().view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    write_offsets = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[write_offsets] = (
            values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        pending_idx = np.flatnonzero(has_more)
        values = values[pending_idx] >> np.uint64(7)
        write_offsets = write_offsets[pending_idx] + 1
    return to_binary_array(data, offsets[bounds * rows.shape[1]])


def unpack(
    cells: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed cells into a single matrix and return it with each cell's row offsets."""
    data, offsets = to_byte_buffer(pa.chunked_array(cells).combine_chunks())
    last_byte_idx = np.flatnonzero(data < 0x80)
    values = data[last_byte_idx].astype(np.int64)
    sizes = np.diff(last_byte_idx, prepend=-1).astype(np.uint8)
    pending_idx = np.flatnonzero(sizes > 1)
    bytes_read = 1
    while len(pending_idx):
        values[pending_idx] = (
            values[pending_idx] << 7
            | data[last_byte_idx[pending_idx] - bytes_read] & 0x7F
        )
        bytes_read += 1
        pending_idx = pending_idx[sizes[pending_idx] > bytes_read]
    return values.reshape(-1, width), np.searchsorted(last_byte_idx, offsets) // width


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition rows, returning stable sort indices, non-empty shard ids and their offsets."""
    shard_ids = (hashes.view(np.int64) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sort_idx = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[sort_idx].astype(np.int64)
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    return sort_idx, shard_ids[bounds[:-1]], bounds


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a non-negative matrix and the inverse indices."""
    codes, inverse = np.unique(_row_sort_keys(rows), return_inverse=True)
    distinct_idx = np.empty(len(codes), np.int64)
    distinct_idx[inverse] = np.arange(len(rows))
    return rows.take(distinct_idx, axis=0), inverse


def count_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct rows and counts. Faster than `distinct_rows` if a row fits 63 bits."""
    radices = [int(column.max(initial=0)) + 1 for column in rows.T]
    if math.prod(radices) >= 1 << 63:
        distinct, inverse = distinct_rows(rows)
        return distinct, np.bincount(inverse)
    codes, counts = np.unique(_row_sort_keys(rows), return_counts=True)
    return np.column_stack(np.unravel_index(codes, radices)), counts


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the values for each row of `query_keys`, or zeros for rows missing from `keys`."""
    key_codes, query_codes = np.split(
        _row_sort_keys(np.concatenate([keys, query_keys])), [len(keys)]
    )
    sort_idx = np.argsort(key_codes, kind="stable")
    positions = np.searchsorted(key_codes[sort_idx], query_codes)
    positions[np.append(key_codes[sort_idx], -1)[positions] != query_codes] = len(keys)
    default_row = np.zeros((1, *values.shape[1:]), values.dtype)
    return np.concatenate([values.take(sort_idx, axis=0), default_row]).take(
        positions, axis=0
    )


def _row_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row as a single integer that preserves equality and lexicographic order."""
    codes = rows[:, 0]
    for column in rows.T[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + column
    return codes
