"""Detect near-duplicate documents with a self-join on a binary trie of SimHash fingerprints.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their paths, and
prunes a pair once it exceeds the threshold. Spark joins handle the upper levels until the
fingerprints under a node pair fit in one task; the remaining levels are traversed within tasks.

Fingerprints within Hamming distance `d` match on at least one of `d + 1` blocks. One trie is built
per block, with that block rotated into the most significant bits and required to match exactly.
This misses no matches and skips the levels where the join would be close to a cross join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import sizes_to_offsets
from mailsift.llm.components import connected_components, union_components
from mailsift.llm.frames import map_groups, map_texts, stored, select_texts
from mailsift.llm.words import HASH_SEED
from mailsift.operators.skew import lookup_join

_FINGERPRINT_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 100_000
_NODE_KEY = ["trie", "path"]
_NODE_PAIR_KEY = ["trie", "depth", "left_path", "right_path"]


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash of each document and return (doc_id, fingerprint).

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is
    ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text shorter than `shingle_words` forms one shingle. A text with no words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return [
            batch["doc_id"],
            np.frombuffer(b"".join(map(compute_fingerprint, texts)), np.int64),
        ]

    return map_texts(
        select_texts(documents), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    task_size: int = 200_000,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, kept) for each (doc_id, text) row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest ID in the connected component, and that document is marked
    `kept`. Fingerprints are deduplicated before building the trie, and each task traverses at most
    `task_size` of them per node pair.

    Very long texts are fingerprinted in full.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Tied bits
    resolve to 0. Duplicate rows get the same result, rows with a null ID are dropped, extra columns
    are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63 bits"
        )
    doc_fingerprints = stored(fingerprints(documents, shingle_words))
    leaves = doc_fingerprints.groupBy("fingerprint").agg(
        F.expr("min(doc_id) node"), F.expr("count(*) copies")
    )
    leaves = stored(leaves)
    edges = map_groups(
        reduce(
            DataFrame.union,
            _traverse_upper_levels(leaves, max_distance, max(task_size, 2)),
        ),
        _NODE_PAIR_KEY,
        partial(_build_spanning_forest, max_distance),
        "node bigint, root bigint",
        order=["key"],
    )
    components = (
        leaves.join(connected_components(edges), "node", "left")
        .filter("copies > 1 or component_id is not null")
        .selectExpr("fingerprint", "coalesce(component_id, node) as component_id")
    )
    return (
        lookup_join(
            doc_fingerprints,
            components,
            ["fingerprint"],
            salt_by=["doc_id"],
            how="left",
        )
        .selectExpr(
            "doc_id", "fingerprint", "coalesce(component_id, doc_id) as component_id"
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def _block_bits(max_distance: int) -> int:
    return _FINGERPRINT_BITS // (max_distance + 1)


def _traverse_upper_levels(
    leaves: DataFrame, max_distance: int, task_size: int
) -> Iterator[DataFrame]:
    """At each depth, yield the node pairs that now fit in a task, with their subtries' keys."""
    depth = _block_bits(max_distance)
    rotations = (
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", _FINGERPRINT_BITS - shift)
        )
        for shift in range(0, depth * (max_distance + 1), depth)
    )
    keys = leaves.select("node", F.posexplode(F.array(*rotations)).alias("trie", "key"))
    keys = keys.withColumn(
        "path", F.shiftrightunsigned("key", _FINGERPRINT_BITS - depth)
    )
    self_pair_exprs = "path as left_path", "path as right_path"
    oversized_pairs = stored(
        _count_keys_per_node(keys)
        .filter(F.col("size") > task_size)
        .selectExpr("*", *self_pair_exprs)
    )
    small_groups = (
        keys
        if oversized_pairs.isEmpty()
        else lookup_join(keys, oversized_pairs, _NODE_KEY, ["key"], "anti")
    )
    yield _build_task_rows(small_groups.selectExpr("*", *self_pair_exprs), depth)

    while not oversized_pairs.isEmpty():
        step = min(_LEVELS_PER_JOIN, _FINGERPRINT_BITS - depth)
        depth += step
        keys = lookup_join(
            keys,
            _explode_pair_paths(oversized_pairs).select(_NODE_KEY).distinct(),
            _NODE_KEY,
            salt_by=["key"],
        )
        keys = stored(
            keys.withColumn(
                "path", F.shiftrightunsigned("key", _FINGERPRINT_BITS - depth)
            )
        )
        pairs = stored(
            _expand_child_pairs(
                oversized_pairs, _count_keys_per_node(keys), step, max_distance
            )
        )
        small_groups = _explode_pair_paths(
            pairs.filter(F.col("size").between(2, task_size))
        )
        yield _build_task_rows(
            lookup_join(keys, small_groups, _NODE_KEY, salt_by=["key"]), depth
        )
        oversized_pairs = pairs.filter(F.col("size") > task_size)


def _count_keys_per_node(keys: DataFrame) -> DataFrame:
    return keys.groupBy(_NODE_KEY).agg(F.count("*").alias("size"))


def _explode_pair_paths(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "path", F.expr("explode(array_distinct(array(left_path, right_path)))")
    )


def _build_task_rows(keys: DataFrame, depth: int) -> DataFrame:
    on_left = F.expr("int(path = left_path) as on_left")
    return keys.withColumn("depth", F.lit(depth)).select(
        *_NODE_PAIR_KEY, "key", "node", on_left
    )


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, max_distance: int
) -> DataFrame:
    """Return the descendant pairs `step` levels down whose paths are within `max_distance`."""
    for side in ("left", "right"):
        side_children = children.select(
            "trie",
            F.shiftrightunsigned("path", step).alias(f"{side}_path"),
            F.struct("path", "size").alias(f"{side}_child"),
        )
        pairs = pairs.join(side_children, ["trie", f"{side}_path"])
    pairs = pairs.selectExpr(
        "trie",
        "left_child.path as left_path",
        "right_child.path as right_path",
        "left_child.size + if(left_child = right_child, 0, right_child.size) as size",
    )
    return pairs.filter(
        f"left_path <= right_path and bit_count(left_path ^ right_path) <= {max_distance}"
    )


def _build_spanning_forest(
    max_distance: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> list:
    """Build a spanning forest of the near-duplicate graph under each node pair."""
    starts, stops = bounds[:-1], bounds[1:]
    left_stops = starts + np.add.reduceat(batch["on_left"].to_numpy(), starts)
    right_starts = np.where(left_stops == stops, starts, left_stops)
    pairs = np.array([starts, left_stops, right_starts, stops, np.zeros_like(starts)])
    keys = batch["key"].to_numpy().view(np.uint64)
    nodes = batch["node"].to_numpy()
    roots = np.arange(len(batch))
    for left, right in _traverse_subtries(
        keys, pairs, _block_bits(max_distance), max_distance
    ):
        union_components(roots, left, right)
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots][is_non_root]]


def _traverse_subtries(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple]:
    """Yield the indices of key pairs within Hamming distance `max_distance`.

    Each node is a range of the sorted keys. The five rows of `pairs` hold the left node's start
    and stop, the right node's start and stop, and the Hamming distance between their paths.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # A subtrie with one key has no branches, so two such keys can be compared directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        left, left_stop, right, right_stop, distances = pairs[:, ~is_leaf_pair]
        cumulative_zeros = sizes_to_offsets(
            keys & np.uint64(1 << (_FINGERPRINT_BITS - 1 - depth)) == 0
        )
        left_split = left + cumulative_zeros[left_stop] - cumulative_zeros[left]
        right_split = right + cumulative_zeros[right_stop] - cumulative_zeros[right]
        pairs = np.hstack(
            [
                [left, left_split, right, right_split, distances],
                [left, left_split, right_split, right_stop, distances + 1],
                [left_split, left_stop, right, right_split, distances + 1],
                [left_split, left_stop, right_split, right_stop, distances],
            ],
            dtype=np.int32,
        )
        is_nonempty = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
        stack.append(
            (
                depth + 1,
                pairs[
                    :, is_nonempty & (pairs[0] <= pairs[2]) & (pairs[4] <= max_distance)
                ],
            )
        )
