"""Mine (anchor, positive, negative) triplets for training an embedding model.

A hard negative scores high enough to be confused with the positive, but not so high that it is
likely a mislabeled positive. Negatives are therefore drawn from a window below the positive's score.

Anchors and candidates are hash-partitioned into blocks of bounded size. Each task multiplies an
anchor block by a candidate block, tile by tile, using Strassen's algorithm. It keeps the best rows
in top-k heaps, which Spark merges across blocks. This runs twice: within each label to find the
positives, then over all rows to find the negatives in their score windows. Scores are integers, so
the result is exact and independent of partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm import strassen
from mailsift.llm.arrays import sizes_to_offsets, parent_indices
from mailsift.llm.frames import arrow_schema, stored
from mailsift.llm.vectors import as_matrix, quantise
from mailsift.operators.skew import lookup_join, materialize_with_stats, top_per_group

_POSITIVES_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id bigint, negative_score bigint"
_TILE_ANCHORS, _TILE_CANDIDATES = 256, 1024
_INT64_MIN = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Scores are inner products of vectors quantized as floor(`scale` * x).

    Each anchor gets up to `positives` rows with the same label. Each positive gets up to
    `negatives` rows with other labels that score within `window`, given as percentages of the
    positive's score. The block sizes bound per-task memory and do not affect the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    window: tuple[int, int] = (30, 90)
    anchor_block: int = 16_384
    candidate_block: int = 16_384

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.anchor_block, self.candidate_block)
            < 1
        ):
            raise ValueError("the numbers of rows must be positive")
        if not 0 <= self.window[0] <= self.window[1] <= 100:
            raise ValueError(
                f"the window must lie between 0 and 100 per cent: {self.window}"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) rows.

    `embeddings` holds (vec_id, embedding, label), and the `is_anchor` predicate selects anchors.
    `rank` is the 1-based rank among a positive's negatives, by descending score with ties broken
    by smallest id. A positive with a score below zero has an empty window and produces no rows.

    Rows are dropped if their id, label or vector is null, if an element is null or non-finite, or
    if the scaled vector has an L2 norm of 2 ** 31 or more, since its scores could overflow a bigint.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, extra
    columns are ignored, and empty input returns no rows.
    """
    rows = stored(_prepare_embeddings(embeddings, is_anchor, mining.scale))
    label_counts = rows.groupBy("label").agg(
        F.count_if("anchor").alias("anchors"), F.count("*").alias("candidates")
    )
    label_stats = materialize_with_stats(
        label_counts, F.sum("anchors"), F.sum("candidates")
    )
    anchor_positives = stored(
        _find_positives(
            lookup_join(rows, label_stats, ["label"], salt_by=["vec_id"]), mining
        )
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(
            F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
        )
        .join(rows.filter("anchor").hint("merge"), "vec_id")
    )
    grid = _block_grid_shape(
        *(F.lit(total or 0) for total in label_stats.figures), mining
    )
    heaps = _map_block_pairs(
        anchor_positives,
        rows,
        [],
        grid,
        partial(_window_heaps, mining),
        _NEGATIVES_SCHEMA,
    )
    sort_order = [F.desc("negative_score"), "negative_id"]
    top_negatives = top_per_group(
        heaps, ["anchor_id", "positive_id"], sort_order, mining.negatives
    )
    return top_negatives.withColumnRenamed("position", "rank").select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        # Wrap in explode so that the filters below do not recompute the vector.
        F.explode(F.array(quantise("embedding", scale))).alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = rows.dropna().filter(squared_norm < 2.0**62)
    min_row = F.min(F.struct("label", "anchor", "vector")).alias("row")
    return valid_rows.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")


def _find_positives(rows: DataFrame, mining: MiningConfig) -> DataFrame:
    """Find each anchor's top same-label rows. `rows` must have per-label anchor/candidate counts."""
    rows = rows.filter("anchors > 0")
    grid = _block_grid_shape(F.col("anchors"), F.col("candidates"), mining)
    build_heaps = partial(_positive_heaps, mining)
    heaps = _map_block_pairs(
        rows.filter("anchor"), rows, ["label"], grid, build_heaps, _POSITIVES_SCHEMA
    )
    sort_order = [F.desc("positive_score"), "positive_id"]
    return top_per_group(heaps, ["anchor_id"], sort_order, mining.positives)


def _block_grid_shape(
    anchors: Column, candidates: Column, mining: MiningConfig
) -> tuple[Column, Column]:
    """Return the number of anchor blocks and candidate blocks for the given row counts."""
    ratios = anchors / mining.anchor_block, candidates / mining.candidate_block
    return tuple(F.greatest(F.ceil(ratio), F.lit(1)) for ratio in ratios)


def _map_block_pairs(
    anchors: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    grid: tuple[Column, Column],
    func: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Apply `func` to every (anchor block, candidate block) pair within each group."""
    output_schema = arrow_schema(schema)

    def assign_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))

    def group_by_cell(rows: DataFrame, grid_row: Column, grid_column: Column):
        with_cell = rows.select("*", grid_row.alias("row"), grid_column.alias("column"))
        # Create new attribute ids, since attributes shared by both cogroup sides are ambiguous.
        return with_cell.toDF(*with_cell.columns).groupBy(*group_keys, "row", "column")

    def process_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return output_schema.empty_table()
        return pa.table(func(left, right.sort_by("vec_id")), schema=output_schema)

    left = group_by_cell(anchors, assign_block(grid[0]), explode_blocks(grid[1]))
    return left.cogroup(
        group_by_cell(candidates, explode_blocks(grid[0]), assign_block(grid[1]))
    ).applyInArrow(process_pair, schema)


def _positive_heaps(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> list:
    anchor_ids = anchors["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    heaps = TopKHeaps(len(anchors), mining.positives)
    for rows, columns, scores in _score_tiles(anchors, candidates):
        heaps.offer(rows, ids[columns], scores, anchor_ids[rows, None] != ids[columns])
    heap_indices, positive_ids, scores = heaps.entries()
    return [anchor_ids[heap_indices], positive_ids, scores]


def _window_heaps(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> list:
    positives = anchors["positives"].combine_chunks()
    bounds = sizes_to_offsets(positives.value_lengths().to_numpy())
    anchor_indices = parent_indices(bounds)
    positive_ids, positive_scores = (
        field.to_numpy() for field in positives.flatten().flatten()
    )
    python_int_scores = positive_scores.astype(object)[:, None]
    min_scores = (-(-mining.window[0] * python_int_scores // 100)).astype(np.int64)
    max_scores = (mining.window[1] * python_int_scores // 100).astype(np.int64)

    unique_labels = anchors["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (anchors, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    heaps = TopKHeaps(len(anchor_indices), mining.negatives)
    for rows, columns, tile in _score_tiles(anchors, candidates):
        windows = slice(bounds[rows.start], bounds[rows.stop])
        scores = tile[anchor_indices[windows] - rows.start]
        eligible = (
            anchor_labels[anchor_indices[windows], None] != candidate_labels[columns]
        )
        eligible &= (min_scores[windows] <= scores) & (scores <= max_scores[windows])
        heaps.offer(windows, ids[columns], scores, eligible)
    heap_indices, negative_ids, scores = heaps.entries()
    anchor_ids = anchors["vec_id"].to_numpy()[anchor_indices[heap_indices]]
    return [
        anchor_ids,
        positive_ids[heap_indices],
        positive_scores[heap_indices],
        negative_ids,
        scores,
    ]


def _score_tiles(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
    """Score two blocks, yielding (anchor slice, candidate slice, scores) for each tile."""
    vectors = [side["vector"].combine_chunks() for side in (anchors, candidates)]
    max_dim = max(pc.max(side.value_lengths()).as_py() for side in vectors)
    left, right = (as_matrix(side, max_dim) for side in vectors)
    for rows in _slices(len(left), _TILE_ANCHORS):
        for columns in _slices(len(right), _TILE_CANDIDATES):
            yield rows, columns, strassen.multiply(left[rows], right[columns].T)


def _slices(count: int, size: int) -> Iterator[slice]:
    return (
        slice(n * size, min((n + 1) * size, count))
        for n in range(math.ceil(count / size))
    )


class TopKHeaps:
    """Min-heaps that each keep their top `size` (score, id) entries, with the worst at the root.

    The top k across several heaps equals the top k of their combined input, so heaps built in
    different tasks can be merged in any order.
    """

    def __init__(self, count: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(count)]
        self._bars = np.full((count, 1), _INT64_MIN)

    def offer(
        self,
        heap_slice: slice,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Push each row's eligible scores onto its heap. `ids` holds the id of each column."""
        mask = eligible & (scores >= self._bars[heap_slice])
        # Prune to the top k per row so large groups of identical vectors skip the loop below.
        overfull = np.flatnonzero(mask.sum(axis=1) > self._size)
        sort_keys = (
            np.broadcast_to(ids, (len(overfull), len(ids))),
            -scores[overfull],
            ~mask[overfull],
        )
        mask[overfull[:, None], np.lexsort(sort_keys)[:, self._size :]] = False

        rows, columns = np.nonzero(mask)
        candidates = rows + heap_slice.start, scores[rows, columns], ids[columns]
        for heap_index, score, vec_id in zip(
            *(values.tolist() for values in candidates)
        ):
            heap = self._heaps[heap_index]
            heapq.heappush(heap, (score, -vec_id))
            if len(heap) > self._size:
                heapq.heappop(heap)
            if len(heap) == self._size:
                self._bars[heap_index] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return all entries as an array with three rows: heap index, id and score."""
        entries = [
            (i, -key, score)
            for i, heap in enumerate(self._heaps)
            for score, key in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T
