"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.llm.arrays import sizes_to_offsets, expand_ranges, mix64
from mailsift.llm.components import connected_components, union_components
from mailsift.llm.frames import map_groups, stored
from mailsift.operators.skew import lookup_join, materialize_with_stats

_BUCKET_KEY = ["label", "dimensions", "table", "bucket"]
_IS_VALID_EMBEDDING = """label is not null and exists(embedding, x -> x != 0)
    and forall(embedding, x -> x is not null and abs(x) < double('inf'))"""


@dataclass(frozen=True)
class PStableLSH:
    """LSH tables that each quantize `projections` Gaussian projections into bins of `width`.

    The defaults give a recall of 0.9998 at cosine similarity 0.98. Two unrelated vectors collide
    with probability about 1 in 100,000 per table, or 1 in 2,800 across all tables. `for_size` adds
    projections and tables if the expected random collisions per vector exceed `chance_partners`.
    """

    tables: int = 32
    projections: int = 10
    width: float = 1.2
    seed: int = 0
    chance_partners: float = 4.0

    def recall(self, cosine: float) -> float:
        """Return the probability that two vectors with this cosine similarity share a bucket."""
        ratio = self.width / max(math.sqrt(2 - 2 * cosine), 1e-12)
        boundary_prob = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        same_bin_prob = math.erf(ratio / math.sqrt(2)) - boundary_prob
        return -math.expm1(self.tables * math.log1p(-(same_bin_prob**self.projections)))

    def for_size(self, num_vectors: int, cosine: float) -> PStableLSH:
        """Return the smallest configuration for `num_vectors` that preserves recall at `cosine`."""
        scaled, target_recall = self, self.recall(cosine)
        while num_vectors * scaled.recall(0) > self.chance_partners and cosine > 0:
            scaled = replace(scaled, projections=scaled.projections + 1)
            while scaled.recall(cosine) < target_recall:
                scaled = replace(scaled, tables=scaled.tables + 1)
        return scaled

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        rng = np.random.default_rng(self.seed)
        buckets = np.zeros((len(unit_vectors), self.tables), np.int64)
        for _ in range(self.projections):
            directions = rng.standard_normal((unit_vectors.shape[1], self.tables))
            bins = np.floor(
                unit_vectors @ directions / self.width + rng.random(self.tables)
            )
            buckets = mix64(buckets + bins.astype(np.int64)).view(np.int64)
        return buckets


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    hashing: PStableLSH = PStableLSH(),
    block_size: int = 1000,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two vectors are linked if they have the same label and dimension, share a bucket and have a
    cosine similarity of at least `min_cosine` in double precision. `n_links` counts a vector's
    direct neighbors, `component_id` is the smallest id in its connected component, and `kept`
    marks the vector with that id.

    LSH parameters are scaled to each label's distinct vector count while preserving recall.
    Identical vectors are hashed once, and large clusters of near-identical vectors are counted as
    cliques without pairwise comparison. If the rest of a bucket exceeds `block_size`, it is split
    into blocks. Each block pair is compared with one matrix product, emitting neighbor counts and
    a spanning forest rather than individual pairs.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no
    label. High-dimensional vectors are not truncated, and the similarity threshold is inclusive.
    Repeated rows count as duplicates of each other. Rows with a null id are dropped, extra columns
    are ignored, and empty input returns no rows.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    rows = embeddings.filter("vec_id is not null").select(
        F.col("vec_id").cast("bigint"),
        "label",
        "embedding",
        F.when(F.expr(_IS_VALID_EMBEDDING), digest).alias("digest"),
    )
    vectors = stored(_distinct_vectors(rows, hashing, min_cosine))
    vectors = _with_cliques(vectors, min_cosine, block_size)
    block_edges = map_groups(
        _assign_block_pairs(vectors, block_size),
        [*_BUCKET_KEY, "low", "high"],
        partial(_check_blocks, min_cosine),
        "node bigint, partners bigint, root bigint",
        order=["block"],
    )
    edges = stored(block_edges.union(_clique_edges(vectors)))
    components = (
        vectors.join(
            edges.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(partners, 0) as n_links",
            "coalesce(component_id, node) as component_id",
        )
        .filter("n_links > 0")
    )
    members = lookup_join(
        rows.select("vec_id", "digest"), components, ["digest"], ["vec_id"], "left"
    )
    return members.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) n_links",
        "coalesce(component_id, vec_id) component_id",
    ).withColumn("kept", F.expr("vec_id = component_id"))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distinct_vectors(
    rows: DataFrame, hashing: PStableLSH, min_cosine: float
) -> DataFrame:
    """Deduplicate valid vectors into one `node` each, with its `copies` count and LSH `buckets`."""

    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lsh_for_size = cache(partial(hashing.for_size, cosine=min_cosine))
        for batch in batches:
            shapes = np.column_stack(
                [batch["embedding"].value_lengths(), batch["count"]]
            )
            shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
            lsh_configs = [lsh_for_size(size) for _, size in shapes.tolist()]
            num_tables = np.array([lsh.tables for lsh in lsh_configs], np.int64)[
                shape_ids
            ]
            bounds = sizes_to_offsets(num_tables)
            buckets = np.empty(bounds[-1], np.int64)
            for shape_id, lsh in enumerate(lsh_configs):
                indices = np.flatnonzero(shape_ids == shape_id)
                bucket_ids = lsh.buckets(
                    _normalize_embeddings(batch["embedding"].take(indices))
                )
                buckets[expand_ranges(bounds[indices], num_tables[indices])] = (
                    bucket_ids.ravel()
                )
            bucket_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), buckets)
            yield batch.drop_columns("count").append_column("buckets", bucket_lists)

    distinct = stored(
        rows.filter("digest is not null")
        .groupBy("digest", "label")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    with_counts = lookup_join(
        distinct, distinct.groupBy("label").count(), ["label"], salt_by=["node"]
    )
    schema = (
        with_counts.drop("count")
        .withColumn("buckets", F.lit(None).cast("array<bigint>"))
        .schema
    )
    return with_counts.mapInArrow(add_buckets, schema)


def _explode_buckets(vectors: DataFrame, *kept: str) -> DataFrame:
    bucket_exprs = (
        "size(embedding) as dimensions",
        "posexplode(buckets) as (table, bucket)",
    )
    return vectors.selectExpr("node", "label", *bucket_exprs, *kept)


def _with_cliques(vectors: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Add a `clique` column that identifies each group of mutually linked vectors by a node id.

    Overlapping oversized buckets form a cluster. By the triangle inequality, any two vectors within
    half the maximum angle of its centroid are linked. All other vectors get a null `clique`.
    """
    entries = _explode_buckets(vectors)
    sizes = entries.groupBy(_BUCKET_KEY).agg(
        F.expr("struct(count(*) size, min(node) name) as crowd")
    )
    hot_buckets = materialize_with_stats(sizes.filter(F.col("crowd.size") > block_size))
    if not hot_buckets.count:
        return vectors.withColumn("clique", F.lit(None).cast("bigint"))

    # Assign each vector to the largest bucket of any vector it shares an oversized bucket with.
    largest = F.max("crowd").alias("crowd")
    hot_entries = stored(
        lookup_join(entries, hot_buckets, _BUCKET_KEY, salt_by=["node"])
    )
    node_buckets = hot_entries.drop("crowd")
    node_max = hot_entries.groupBy("node").agg(largest)
    bucket_max = node_buckets.join(node_max, "node").groupBy(_BUCKET_KEY).agg(largest)
    clusters = (
        lookup_join(node_buckets, bucket_max, _BUCKET_KEY, salt_by=["node"])
        .groupBy("node")
        .agg(largest)
    )
    members = stored(
        vectors.join(clusters, "node").selectExpr(
            "node", "embedding", "crowd.name clique"
        )
    )

    centroids = (
        members.select("clique", F.posexplode(_l2_normalize("embedding")))
        .groupBy("clique", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("clique")
        .agg(F.expr("sort_array(collect_list(struct(pos, mean))).mean as centre"))
        .withColumn("centre", _l2_normalize("centre"))
    )
    products = F.zip_with(_l2_normalize("embedding"), "centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    near_centroid = cosine > math.sqrt((1 + min_cosine) / 2) + 1e-9
    cliques = lookup_join(members, centroids, ["clique"], salt_by=["node"]).filter(
        near_centroid
    )
    return stored(vectors.join(cliques.select("node", "clique"), "node", "left"))


def _l2_normalize(vector_col: str) -> Column:
    l2_norm = F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return let(
        l2_norm, lambda norm: F.transform(vector_col, lambda x: F.try_divide(x, norm))
    )


def _clique_edges(vectors: DataFrame) -> DataFrame:
    members = vectors.select("node", "copies", "clique").dropna()
    cliques = members.groupBy("clique").agg(
        F.expr("sum(copies) size"), F.expr("min(node) root")
    )
    edges = lookup_join(members, cliques, ["clique"], salt_by=["node"])
    return edges.selectExpr("node", "size - copies as partners", "root")


def _assign_block_pairs(vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every block pair (`low`, `high`) that includes its `block`.

    Members of a bucket's largest clique get negative block ids, and those blocks need no comparison
    with each other. Most buckets have nothing to compare and are filtered out before the embeddings
    are joined back in.
    """
    entries = _explode_buckets(vectors, "clique")
    candidate_buckets = (
        entries.groupBy(*_BUCKET_KEY, "clique")
        .count()
        .groupBy(_BUCKET_KEY)
        .agg(
            F.expr("sum(count) size"),
            F.expr("max(nvl2(clique, struct(count, clique), null)) main"),
        )
        .filter("size > 1 and not size <=> main.count")
        .selectExpr(
            *_BUCKET_KEY,
            "main.clique as main",
            f"ceil(coalesce(main.count, 0) / {block_size}) as inner",
            f"ceil((size - coalesce(main.count, 0)) / {block_size}) as outer",
        )
    )
    block_expr = "if(clique = main, -1 - pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
    return (
        lookup_join(entries, candidate_buckets, _BUCKET_KEY, salt_by=["node"])
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(if(block < 0, 0, -inner), outer - 1))")
        )
        .selectExpr(
            *_BUCKET_KEY,
            "node",
            "block",
            "least(block, other) low",
            "greatest(block, other) high",
        )
        .join(
            vectors.select("node", "copies", "embedding", "buckets", "clique"), "node"
        )
        .withColumn("buckets", F.expr("slice(buckets, 1, table)"))
    )


def _check_blocks(min_cosine: float, batch: pa.RecordBatch, bounds: np.ndarray) -> list:
    nodes, copies, blocks, low, high = (
        batch[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    cliques = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    cliques = np.where(cliques < 0, -1 - np.arange(len(batch)), cliques)
    degrees = np.zeros(len(batch), np.int64)
    roots = nodes.copy()
    for start, stop in zip(bounds, bounds[1:]):
        group = slice(start, stop)
        vectors = _normalize_embeddings(batch["embedding"][group])
        if low[start] == high[start]:
            left, right = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
        else:
            split_index = np.count_nonzero(blocks[group] == low[start])
            left, right = np.nonzero(
                vectors[:split_index] @ vectors[split_index:].T >= min_cosine
            )
            right = right + split_index
        if not len(left):
            continue
        # Count each pair once: in its clique, or else in the first table where it collides.
        earlier_tables = (
            batch["buckets"][group].flatten().to_numpy().reshape(stop - start, -1).T
        )
        for keys in (cliques[group], *earlier_tables):
            if not len(left):
                break
            is_new_pair = keys[left] != keys[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        np.add.at(degrees[group], left, copies[group][right])
        np.add.at(degrees[group], right, copies[group][left])
        parents = np.arange(stop - start)
        union_components(parents, left, right)
        roots[group] = nodes[group][parents]
    is_linked = degrees > 0
    return [nodes[is_linked], degrees[is_linked], roots[is_linked]]
