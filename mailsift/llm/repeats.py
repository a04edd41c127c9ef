"""Find and remove repeated substrings using enhanced suffix arrays.

Spark partitions the corpus suffixes into shards (`suffix_shards`). Tasks build each shard's suffix
array and scan its LCP interval tree for maximal repeats (`suffix_array`). Suffixes are compared
only up to the end of their `stretch`, so a long repeat appears as overlapping fragments that cover
it exactly. This is sufficient for removal; `repeat_extension` recovers the full-length repeat.

Texts are read as UTF-8 bytes, positions are zero-based byte offsets, and repeats never cross
document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    merge_ranges,
    parent_indices,
    to_byte_buffer,
    build_struct_lists,
)
from mailsift.llm.frames import map_groups, map_texts, join_lookup, stored, select_texts
from mailsift.llm.repeat_extension import extend_repeats
from mailsift.llm.suffix_array import build_suffix_array, find_maximal_repeats
from mailsift.llm.suffix_shards import STRETCH_KEY, shard_windows

SHARD_SIZE = 8000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_STRETCH_BATCH_SIZE = 1000
_ROW_SHIFT = 32


def remove_repeats(
    documents: DataFrame, min_length: int = 100, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document ID, then offset, and may overlap. For each (doc_id, text)
    row, return `n_bytes`, the maximal `removed` spans, the `kept` bytes, and their decoded `text`.
    Partially removed multi-byte characters decode to U+FFFD.

    Very long texts are searched in full, including for repeats within the same document.

    Nothing is removed from null or short texts. Rows with the same ID are treated as one document:
    they get the same result and are not deduplicated against each other. Rows with a null ID are
    dropped, extra columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(documents)
    shards = shard_windows(texts, min_length, shard_size)
    first_occurrence_spans = map_groups(
        shards.distinct,
        ["shard"],
        partial(_find_duplicate_spans, min_length),
        f"doc_id bigint, start bigint, spans {_SPANS_TYPE}",
        chunk_rows=_STRETCH_BATCH_SIZE,
    )
    # Every occurrence of a stretch after the first is a duplicate in its entirety.
    full_span = F.expr("array(struct(start, start + size as end))")
    spans = (
        shards.placements.selectExpr("doc_id", "start", "length(stretch) as size")
        .join(first_occurrence_spans, ["doc_id", "start"], "left")
        .select("doc_id", F.explode(F.coalesce("spans", full_span)).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    deduplicated = map_texts(
        texts.join(stored(spans), "doc_id", "left"),
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def repeat_groups(
    documents: DataFrame, min_length: int = 100, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return every maximal repeat of at least `min_length` bytes, with all its occurrences.

    A repeat is maximal if extending it by one byte in either direction reduces its occurrence
    count. Repeats are keyed by (first_doc_id, first_start, length). Each row encodes `count` of the
    repeat's `occurrences` in `doc_id`, beginning at `start` and spaced `period` bytes apart; a
    single occurrence has period 0. This keeps the row count linear rather than quadratic in the
    length of a run of identical bytes or lines.

    A substring of a repeat that also occurs elsewhere is reported as a separate repeat, so many
    near-duplicates of a text can produce far more rows than input bytes. Use `remove_repeats` if
    only removal is needed. Very long texts and edge cases are handled as in that function.
    """
    texts = select_texts(documents)
    shards = shard_windows(texts, min_length, shard_size)
    repeat_offsets = map_groups(
        shards.distinct,
        ["shard"],
        partial(_find_repeat_starts, min_length),
        "shard bigint, stretch binary, shift bigint",
        chunk_rows=_STRETCH_BATCH_SIZE,
    )
    # Join on a hash of the stretch key. Collisions only add false-positive starts, which are
    # filtered out when the text is read.
    join_key = F.xxhash64(*STRETCH_KEY).alias("key")
    placements = shards.placements.select(join_key, "doc_id", "start")
    starts = join_lookup(placements, repeat_offsets.select(join_key, "shift"), ["key"])
    starts = starts.selectExpr("doc_id", "start + shift as start").distinct()
    return extend_repeats(texts, starts, min_length, shard_size)


def _iter_repeat_occurrences(
    min_length: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield batches of maximal repeat occurrences across distinct stretches.

    Each array has one column per occurrence and five rows: the stretch index, the offset within
    the stretch, the document ID and start of the repeat's first occurrence, and the repeat length.
    """
    has_duplicates = batch["copied"].to_numpy(zero_copy_only=False)
    suffixes = build_suffix_array(batch["stretch"], has_duplicates, min_length)
    doc_ids, doc_rank = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    packed_positions = (doc_rank << _ROW_SHIFT) + batch["start"].to_numpy()
    for repeats in find_maximal_repeats(suffixes, min_length):
        row = suffixes.string[repeats.suffixes]
        offset = suffixes.offset[repeats.suffixes]
        earliest = np.minimum.reduceat(
            packed_positions[row] + offset, repeats.bounds[:-1]
        )
        rank, start = np.divmod(earliest, 1 << _ROW_SHIFT)
        repeat_idx = parent_indices(repeats.bounds)
        yield np.array(
            [
                row,
                offset,
                doc_ids[rank][repeat_idx],
                start[repeat_idx],
                repeats.lengths[repeat_idx],
            ]
        )


def _find_repeat_starts(
    min_length: int, batch: pa.RecordBatch, _bounds: np.ndarray
) -> list:
    packed_positions = np.empty(0, np.int64)
    for row, offset, *_ in _iter_repeat_occurrences(min_length, batch):
        packed_positions = np.union1d(packed_positions, (row << _ROW_SHIFT) + offset)
    row, offset = np.divmod(packed_positions, 1 << _ROW_SHIFT)
    return [batch["shard"].take(row), batch["stretch"].take(row), offset]


def _find_duplicate_spans(
    min_length: int, batch: pa.RecordBatch, _bounds: np.ndarray
) -> list:
    """Return the spans in each stretch's first occurrence that duplicate earlier text."""
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    spans = np.empty((3, 0), np.int64)
    for row, offset, first_doc_id, first_start, length in _iter_repeat_occurrences(
        min_length, batch
    ):
        start = starts[row] + offset
        is_duplicate = (doc_ids[row] != first_doc_id) | (start != first_start)
        spans = _merge_spans_by_row(
            *np.hstack([spans, np.array([row, start, start + length])[:, is_duplicate]])
        )
    return [
        doc_ids,
        starts,
        build_struct_lists(spans[0], len(batch), start=spans[1], end=spans[2]),
    ]


def _merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts, ends = merge_ranges(
        (rows << _ROW_SHIFT) + starts, (rows << _ROW_SHIFT) + ends
    )
    return np.array([*np.divmod(starts, 1 << _ROW_SHIFT), ends % (1 << _ROW_SHIFT)])


def _remove_spans(chunk: pa.RecordBatch) -> list:
    data, offsets = to_byte_buffer(chunk["text"])
    spans = chunk["spans"].flatten()
    rows = parent_indices(
        sizes_to_offsets(chunk["spans"].value_lengths().fill_null(0).to_numpy())
    )
    rows, starts, ends = _merge_spans_by_row(
        rows, *(field.to_numpy() for field in spans.flatten())
    )

    span_bounds = np.column_stack(
        [offsets[rows] + starts, offsets[rows] + ends]
    ).ravel()
    run_lengths = np.diff(span_bounds, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_counts = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
    return [
        chunk["doc_id"],
        np.diff(offsets),
        build_struct_lists(rows, len(chunk), start=starts, end=ends),
        to_binary_array(retained_bytes, offsets - sizes_to_offsets(removed_counts)),
    ]
