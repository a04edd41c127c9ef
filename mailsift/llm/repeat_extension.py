"""Extend repeats from their initial bytes to their full length, with no upper limit.

Suffixes are read in segments of increasing width. Suffixes that match up to a given `depth` share
a `prefix`, and the LCP interval tree of their next segments yields the repeats ending there. A
suffix is extended only while its prefix is repeated and left-diverse, so the cost scales with the
output size. Periodic text is skipped rather than read (see `periodic_runs`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    to_byte_buffer,
    build_struct_lists,
)
from mailsift.llm.frames import map_groups, join_lookup, stored, stored_briefly
from mailsift.llm.periodic_runs import skip_runs
from mailsift.llm.suffix_array import SuffixArray, find_maximal_repeats
from mailsift.llm.suffix_reads import (
    OUT_OF_BOUNDS,
    POSITION_COLUMNS,
    REPEAT_COLUMNS,
    byte_at,
    filter_left_diverse,
    read_texts,
)
from mailsift.operators.skew import materialize_with_stats
from mailsift.storage import filesystem
from mailsift.storage.scratch import new_temp_path

WIDTH_GROWTH_FACTOR = 8

_LEAF_BATCH_SIZE = 1000
_MAX_TASK_BYTES = 32 << 20
_LEAF_HASH_EXPR = "unhex(sha2(concat(prefix, segment), 256)) as leaf"

Materializer = Callable[[DataFrame], DataFrame]


def extend_repeats(
    texts: DataFrame, starts: DataFrame, min_length: int, shard_size: int
) -> DataFrame:
    """Return all occurrences of the maximal repeats, using the `repeats.repeat_groups` schema.

    `starts` must contain (doc_id, start) for every occurrence of each repeat's first `min_length`
    bytes, and may include false positives. Each task scans at most `shard_size` distinct segments
    per prefix.

    Each iteration writes out its completed repeats and deletes its segments, so query plans and
    broadcasts do not accumulate across iterations.
    """
    seeds = starts.selectExpr(*POSITION_COLUMNS, "binary('') as prefix", "0L as depth")
    with stored_briefly(
        _extend_prefixes(_read_segments(texts, seeds, min_length))
    ) as candidates:
        suffixes = stored(filter_left_diverse(candidates))
    spark = texts.sparkSession
    width = min_length
    paths = []
    while not paths or not suffixes.isEmpty():
        periodic_repeats, suffixes = skip_runs(texts, suffixes)
        width = min(width * WIDTH_GROWTH_FACTOR, _max_segment_width(suffixes))
        paths.append(new_temp_path(spark, "repeats"))
        with _temporary_store() as store:
            segments = store(_read_segments(texts, suffixes, width))
            segment_repeats = _find_repeats_within_segments(segments, shard_size, store)
            repeats = stored(
                reduce(DataFrame.unionByName, periodic_repeats, segment_repeats),
                paths[-1],
            )
            suffixes = stored(filter_left_diverse(_extend_prefixes(segments)))
    return spark.read.schema(repeats.schema).parquet(*map(filesystem.literal, paths))


@contextmanager
def _temporary_store() -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(stored_briefly(df))


def _find_repeats_within_segments(
    segments: DataFrame, shard_size: int, store: Materializer
) -> DataFrame:
    """Return the occurrences of maximal repeats that end within the given segments."""
    segments, leaves = _split_skewed_prefixes(segments, shard_size, store)
    fields = ", ".join(f"{name}: bigint" for name in REPEAT_COLUMNS)
    schema = f"leaf binary, width int, repeats array<struct<{fields}>>"
    leaf_repeats = map_groups(
        leaves, ["prefix"], _scan_leaves, schema, ["segment"], _LEAF_BATCH_SIZE
    )
    leaf_repeats = materialize_with_stats(
        leaf_repeats.filter("size(repeats) > 0"), store=store
    )
    matches = join_lookup(
        segments.select("leaf", "width", *POSITION_COLUMNS),
        leaf_repeats,
        ["leaf", "width"],
    )
    return matches.selectExpr(
        "inline(repeats)", *POSITION_COLUMNS, "0L as period", "1L as count"
    )


def _max_segment_width(suffixes: DataFrame) -> int:
    """Return the largest width at which any single document's segments fit in one task."""
    max_suffixes_per_doc = (
        suffixes.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    )
    return max(_MAX_TASK_BYTES // (max_suffixes_per_doc or 1), 1)


def _read_segments(texts: DataFrame, suffixes: DataFrame, width: int) -> DataFrame:
    """Read each suffix's preceding byte (`left`) and the `segment` that follows its prefix."""

    def read_segment(data: Column, suffix: Column) -> Column:
        position = (suffix.start + suffix.depth + 1).cast("int")
        return F.struct(
            *(suffix[name].alias(name) for name in ("start", "prefix", "depth")),
            byte_at(data, suffix.start - 1).alias("left"),
            F.substring(data, position, width).alias("segment"),
        )

    segments = read_texts(texts, suffixes.drop("left"), read_segment)
    return segments.selectExpr("*", f"{width} as width", _LEAF_HASH_EXPR)


def _extend_prefixes(segments: DataFrame) -> DataFrame:
    """Keep suffixes with a full-width segment and extend each prefix by that segment."""
    full_segments = segments.filter("length(segment) = width")
    return full_segments.selectExpr(
        *POSITION_COLUMNS, "left", "leaf as prefix", "depth + width as depth"
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments within each prefix so that duplicates do not inflate task size."""
    leaves = segments.groupBy("leaf", "prefix", "segment", "depth", "width").agg(
        F.count("*").alias("copies"),
        F.min("left").alias("least_left"),
        F.max("left").alias("greatest_left"),
        F.min(F.struct("doc_id", "start")).alias("first"),
    )
    return leaves.select("*", "first.*").drop("first")


def _split_skewed_prefixes(
    segments: DataFrame, shard_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return (segments, leaves), halving the segments of skewed prefixes until they fit in a task.

    First halves keep their prefix and have fewer distinct values. Second halves move to a new
    prefix extended by the first half. A split segment has no leaf at its original `width`.
    """
    parts, split_keys = [], []
    while True:
        leaves = store(_deduplicate_segments(segments))
        parts.append((segments, leaves))
        skewed_prefixes = materialize_with_stats(
            leaves.groupBy("prefix", "width")
            .agg(
                F.expr(
                    f"count(*) > {shard_size} or sum(length(segment)) > {_MAX_TASK_BYTES} as full"
                ),
                F.expr("int(max(length(segment)) div 2) as half"),
            )
            .filter(F.col("full") & (F.col("half") > 0))
            .drop("full"),
            store=store,
        )
        if not skewed_prefixes.count:
            break
        split_keys.append(skewed_prefixes.rows)
        split_expr = """inline(slice(array(
            struct(prefix, substring(segment, 1, half) segment, depth, half width),
            struct(
                unhex(sha2(concat(prefix, substring(segment, 1, half)), 256)) prefix,
                substring(segment, half + 1) segment, depth + half depth, width - half width)
        ), 1, if(length(segment) < half, 1, 2)))"""
        skewed_segments = join_lookup(segments, skewed_prefixes, ["prefix", "width"])
        segments = store(
            skewed_segments.selectExpr(
                *POSITION_COLUMNS, "left", split_expr
            ).selectExpr("*", _LEAF_HASH_EXPR)
        )

    segments, leaves = (reduce(DataFrame.unionByName, part) for part in zip(*parts))
    if split_keys:
        leaves = join_lookup(
            leaves, reduce(DataFrame.union, split_keys), ["prefix", "width"], "anti"
        )
    return segments, leaves


def _scan_leaves(leaves: pa.RecordBatch, bounds: np.ndarray) -> list:
    """For each leaf, list the maximal repeats that are a prefix of it and end within its width."""
    depth, width, copies, doc_ids, starts = (
        leaves[name].to_numpy()
        for name in ("depth", "width", "copies", "doc_id", "start")
    )
    suffixes = _build_leaf_suffix_array(leaves, bounds)
    position_order = np.lexsort((starts, doc_ids))
    rank = np.argsort(position_order)
    matches = [np.empty((5, 0), np.int64)]
    for repeats in find_maximal_repeats(suffixes, 1):
        leaf_idx = suffixes.string[repeats.suffixes]
        repeat_idx = parent_indices(repeats.bounds)
        is_first_entry = (np.diff(leaf_idx, prepend=-1) != 0) | (
            np.diff(repeat_idx, prepend=-1) != 0
        )
        earliest = position_order[
            np.minimum.reduceat(rank[leaf_idx], repeats.bounds[:-1])
        ][repeat_idx]
        occurrences = np.add.reduceat(
            copies[leaf_idx] * is_first_entry, repeats.bounds[:-1]
        )[repeat_idx]
        length = repeats.lengths[repeat_idx]
        rows = np.array(
            [leaf_idx, doc_ids[earliest], starts[earliest], length, occurrences]
        )
        matches.append(
            rows[:, is_first_entry & (length - depth[leaf_idx] < width[leaf_idx])]
        )
    matches = np.hstack(matches)
    leaf_idx, *fields = matches[:, np.argsort(matches[0], kind="stable")]
    repeats = build_struct_lists(
        leaf_idx, len(leaves), **dict(zip(REPEAT_COLUMNS, fields))
    )
    return [leaves["leaf"], leaves["width"], repeats]


def _build_leaf_suffix_array(leaves: pa.RecordBatch, bounds: np.ndarray) -> SuffixArray:
    """Build a suffix array from sorted leaves.

    A leaf with duplicates gets two entries, holding its minimum and maximum preceding byte.
    """
    depth, copies, min_left, max_left = (
        leaves[name].to_numpy()
        for name in ("depth", "copies", "least_left", "greatest_left")
    )
    data, offsets = to_byte_buffer(leaves["segment"])
    segments = np.split(data, offsets[1:-1])
    leaf_lcp = depth + np.array(
        [0, *map(_common_prefix_length, segments, segments[1:])]
    )
    leaf_lcp[bounds[:-1]] = 0

    entry_offsets = sizes_to_offsets(np.minimum(copies, 2))
    leaf_idx = parent_indices(entry_offsets)
    lcp = (depth + np.diff(offsets))[leaf_idx]
    left = max_left[leaf_idx]
    lcp[entry_offsets[:-1]], left[entry_offsets[:-1]] = leaf_lcp, min_left
    preceding = np.where(left == OUT_OF_BOUNDS, -1 - np.arange(len(leaf_idx)), left)
    return SuffixArray(leaf_idx, np.zeros_like(leaf_idx), lcp, preceding)


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    return np.append(one[: len(other)] != other[: len(one)], True).argmax()
