"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import stored
from mailsift.operators.skew import lookup_join, materialize_with_stats

EDGES_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for undirected edges, given as two id columns.

    A component's id is its smallest node, which is omitted from the output. Each iteration points
    every node at its smallest neighbour, moves its other edges to that parent and shortcuts to the
    grandparent (Liu and Tarjan, 2019), so the iteration count is logarithmic in component size.
    High-degree nodes do not cause skew: minima are pre-aggregated and the joins are salted.
    """
    edges = _orient_edge(*map(F.col, links.columns))
    edges = stored(links.select(edges).filter("node != lower").distinct())
    # There are often far fewer edges than documents, and the edge count never grows.
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(edges.count() / EDGES_PER_TASK))
    edges = edges.coalesce(num_partitions)
    while True:
        parents = edges.groupBy(F.col("node").alias("end")).agg(
            F.min("lower").alias("up")
        )
        parents = materialize_with_stats(parents.coalesce(num_partitions))
        joined = edges
        for key_col, salt_col in (("node", "lower"), ("lower", "node")):
            joined = lookup_join(
                joined.withColumn("end", F.col(key_col)),
                parents,
                ["end"],
                [salt_col],
                "left",
            )
            joined = joined.withColumnRenamed("up", f"{key_col}_parent")
        is_parent_edge = F.col("lower") == F.col("node_parent")
        relinked = joined.select(
            *_orient_edge(
                F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent")),
                F.coalesce("lower_parent", "lower"),
            ),
            (is_parent_edge & F.col("lower_parent").isNull()).alias("settled"),
        )
        deduplicated = relinked.groupBy("node", "lower").agg(
            F.every("settled").alias("settled")
        )
        result = stored(deduplicated.filter("node != lower").coalesce(num_partitions))
        edges = result.drop("settled")
        if result.filter("not settled").isEmpty():
            return edges.toDF("node", "component_id")


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place within a task. `roots[i]` remains the first row in `i`'s component.

    This lets a task emit one edge per row, regardless of how many pairs it finds.
    """
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
