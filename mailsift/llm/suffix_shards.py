"""Shard a corpus so that identical text windows always land in the same shard.

A window is `length` consecutive bytes of a document. Its anchor (minimizer) is the short substring
with the lowest hash, so identical windows have identical anchors (Schleimer et al., 2003).
Consecutive windows usually share an anchor and are shuffled as one segment (the `stretch` column),
with the anchor as the shard key. Hashes are only used for partitioning, so a collision affects
performance but never correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_slices,
    expand_ranges,
    to_byte_buffer,
    mix64,
)
from mailsift.llm.frames import map_texts, stored
from mailsift.operators.skew import lookup_join, materialize_with_stats

STRETCH_KEY = ["shard", "stretch"]

_CHUNK_SIZE = 1 << 15
_SCAN_BYTES = 16 << 20
# A segment's start, size and anchor offset are shuffled as one bigint, at one row per 35 bytes.
_LOCATION_DTYPE = np.dtype([("start", "<u4"), ("size", "<u2"), ("anchor", "<u2")])
_MAX_LENGTH = 2000


@dataclass(frozen=True)
class Shards:
    """Candidate segments that may contain a duplicate window.

    `placements` has one (shard, stretch, doc_id, start) row per occurrence. `distinct` has one row
    per (shard, stretch), with its earliest (doc_id, start) and a `copied` flag for duplicates.
    """

    placements: DataFrame
    distinct: DataFrame


def shard_windows(texts: DataFrame, length: int, shard_size: int) -> Shards:
    """Shard the windows of (doc_id, text), with at most `shard_size` distinct segments per shard."""
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(
            f"the length of a repeat must be from 1 to {_MAX_LENGTH} bytes"
        )
    placements = stored(
        texts.join(
            stored(_find_shared_anchor_locations(texts, length)), "doc_id"
        ).mapInArrow(
            _extract_stretches,
            "doc_id bigint, start bigint, anchor int, stretch binary",
        )
    )
    anchor_bytes = F.expr(f"substring(stretch, anchor + 1, {_anchor_length(length)})")
    placements = placements.withColumn("shard", F.xxhash64(anchor_bytes))
    results, windows_per_band = [], length
    while True:
        location = F.struct("doc_id", "start")
        distinct = placements.groupBy(STRETCH_KEY).agg(
            F.min(location).alias("a"), F.max(location).alias("z")
        )
        distinct = stored(distinct.selectExpr(*STRETCH_KEY, "a.*", "a != z as copied"))
        oversized = materialize_with_stats(
            distinct.groupBy("shard").count().filter(F.col("count") > shard_size)
        )
        if not oversized.count or windows_per_band == 1:
            results.append((placements, distinct))
            return Shards(
                *(reduce(DataFrame.unionByName, parts) for parts in zip(*results))
            )
        joined_dfs = [
            lookup_join(df, oversized, ["shard"], ["doc_id", "start"], "left")
            for df in (placements, distinct)
        ]
        results.append([df.filter("count is null").drop("count") for df in joined_dfs])
        windows_per_band = max(windows_per_band // 4, 1)
        placements = stored(
            _split_into_bands(
                joined_dfs[0].filter("count is not null"), length, windows_per_band
            )
        )


def _anchor_length(length: int) -> int:
    """Return the largest power of two up to a third of the window length, and at least 1."""
    return 1 << max((length // 3).bit_length() - 1, 0)


def _find_shared_anchor_locations(texts: DataFrame, length: int) -> DataFrame:
    """Collect, per document, the locations (`places`) of segments whose anchor is not unique."""
    # A chunk's output depends on its rows, so a retried task must read them in the same order.
    anchors = map_texts(
        texts.sortWithinPartitions("doc_id"),
        partial(_find_stretches, length),
        "key bigint, doc_id bigint, place bigint, shared boolean",
        _SCAN_BYTES,
    )
    flagged = anchors.withColumn(
        "met", F.count("*").over(Window.partitionBy("key")) > 1
    )
    return (
        flagged.filter("shared or met")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )


def _find_stretches(length: int, chunk: pa.RecordBatch) -> list:
    data, offsets = to_byte_buffer(chunk["text"])
    num_windows = len(data) - length + 1
    if num_windows < 1:
        return [[], [], [], []]
    parts = (
        _find_anchor_changes(data, start, length)
        for start in range(0, num_windows, _CHUNK_SIZE)
    )
    changes, anchors, keys = map(np.concatenate, zip(*parts))

    boundaries = np.sort(
        np.concatenate([changes, offsets, np.maximum(offsets - length + 1, 0)])
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    doc_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (starts + length <= offsets[doc_idx + 1])
    starts = starts[is_valid]
    stops = stops[is_valid]
    doc_idx = doc_idx[is_valid]
    change_idx = np.searchsorted(changes, starts, "right") - 1
    locations = np.empty(len(starts), _LOCATION_DTYPE)
    locations["start"] = starts - offsets[doc_idx]
    locations["size"] = stops - starts + length - 1
    locations["anchor"] = anchors[change_idx] - starts

    # An anchor that repeats within the chunk is known to be shared. Only one of its rows needs the
    # real key to match other chunks. The rest get synthetic keys so frequent anchors cause no skew.
    keys = keys[change_idx].view(np.int64)
    doc_ids = chunk["doc_id"].to_numpy()[doc_idx]
    _, first_idx, inverse_idx, counts = np.unique_all(keys)
    shuffle_keys = (doc_ids << 32) + locations["start"]
    shuffle_keys[first_idx] = keys[first_idx]
    return [shuffle_keys, doc_ids, locations.view(np.int64), counts[inverse_idx] > 1]


def _find_anchor_changes(
    data: np.ndarray, start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the window offset, anchor position and hash of each anchor change in one slice."""
    hashes = data[start : start + _CHUNK_SIZE + length - 1].astype(np.uint64)
    span, anchor_length = 1, _anchor_length(length)
    while span < anchor_length:
        hashes = mix64(hashes[:-span]) + hashes[span:]
        span *= 2
    hashes = mix64(hashes)

    # Store the position in the low bits to break ties to the left and to recover the argmin.
    position_mask = np.uint64(2 * _CHUNK_SIZE - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    num_candidates = length - anchor_length + 1
    while step := min(span, num_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    changes = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    anchors = (minima[changes] & position_mask).astype(np.int64)
    return changes + start, anchors + start, hashes[anchors]


def _extract_stretches(batches):
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        locations = batch["places"].flatten().to_numpy().view(_LOCATION_DTYPE)
        doc_idx = batch["places"].value_parent_indices().to_numpy()
        starts = offsets[doc_idx] + locations["start"]
        sizes = locations["size"].astype(np.int64)
        # Sort by offset so that the overlap between adjacent segments compresses well.
        order = np.argsort(starts)
        order = order[(starts + sizes <= offsets[doc_idx + 1])[order]]
        for chunk_slice in chunk_slices(sizes_to_offsets(sizes[order]), 1 << 20):
            indices = order[chunk_slice]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx[indices]),
                    "start": locations["start"][indices].astype(np.int64),
                    "anchor": locations["anchor"][indices].astype(np.int32),
                    "stretch": to_binary_array(
                        data[expand_ranges(starts[indices], sizes[indices])],
                        sizes_to_offsets(sizes[indices]),
                    ),
                }
            )


def _split_into_bands(
    placements: DataFrame, length: int, windows_per_band: int
) -> DataFrame:
    """Split segments into bands of `windows_per_band` windows, counting back from the anchor.

    The windows in a band share all but `windows_per_band - 1` bytes. That longer common substring
    determines the new shard key. With one window per band, each shard has one distinct segment.
    """
    min_offset = f"anchor - length(stretch) + {length}"
    bands = f"sequence(({min_offset}) div {windows_per_band}, anchor div {windows_per_band})"
    return (
        placements.withColumn("band", F.expr(f"explode({bands})"))
        .withColumn("core", F.expr(f"int(anchor - band * {windows_per_band})"))
        .withColumn("head", F.expr(f"greatest(core - {windows_per_band - 1}, 0)"))
        .selectExpr(
            "doc_id",
            "start + head as start",
            "anchor - head as anchor",
            f"substring(stretch, head + 1, core - head + {length}) as stretch",
            f"xxhash64(shard, band, substring(stretch, core + 1, {length - windows_per_band + 1})) as shard",
        )
    )
