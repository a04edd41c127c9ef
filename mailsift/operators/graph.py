"""Graph algorithms over the links between a mailbox's messages, for chains of any length.

Edges never cross mailboxes, and most mailboxes are small, so edges are counted first. A mailbox
with at most `MAX_EDGES_PER_TASK` edges is processed in a single task. Only larger ones need
iterative joins, with a number of iterations logarithmic in their size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.skew import lookup_join, materialize_with_stats
from mailsift.storage.scratch import materialize, write_and_reread

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (mailbox, uid, component) for each vertex of undirected (mailbox, uid, other) edges.

    Each component is identified by one of its uids.
    """
    return _compute_components(links, max_edges_per_task, depth=0)


def _compute_components(
    links: DataFrame, max_edges_per_task: int, depth: int
) -> DataFrame:
    endpoints = F.greatest("uid", "other").alias("uid"), F.least("uid", "other").alias(
        "other"
    )
    links = links.filter("uid != other").select("mailbox", *endpoints).distinct()
    small_graphs, large_graphs = _split_by_size(links, max_edges_per_task)
    small_result = small_graphs.groupBy("mailbox").applyInArrow(
        _union_find, "mailbox string, uid bigint, component bigint"
    )
    if large_graphs is None:
        return small_result

    # Randomised contraction (Bögeholz, Brand and Todor, 2020): merge each vertex into the
    # neighbour with the lowest hash, which shrinks any graph by a constant factor.
    neighbours = large_graphs.union(large_graphs.select("mailbox", "other", "uid"))
    priorities = (
        F.expr(f"struct(xxhash64({col}, {depth}) lot, {col} uid)")
        for col in ("uid", "other")
    )
    leaders = neighbours.groupBy("mailbox", "uid").agg(
        F.min(F.least(*priorities)).uid.alias("leader")
    )
    leaders = materialize(leaders)
    # Each pass replaces one endpoint of every edge with its leader and reverses the edge.
    contracted = large_graphs
    for _ in range(2):
        joined = lookup_join(contracted, leaders, ["mailbox", "uid"], salt_by=["other"])
        reversed_edges = joined.select(
            "mailbox", joined.other.alias("uid"), joined.leader.alias("other")
        )
        contracted = write_and_reread(reversed_edges.distinct())
    leader_components = _compute_components(
        contracted, max_edges_per_task, depth + 1
    ).withColumnRenamed("uid", "leader")
    labelled = lookup_join(
        leaders, leader_components, ["mailbox", "leader"], salt_by=["uid"], how="left"
    )
    large_result = labelled.select("mailbox", "uid", F.coalesce("component", "leader"))
    return write_and_reread(small_result.union(large_result))


def find_chain_roots(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (mailbox, uid, origin, hops) for each (mailbox, uid, other) edge.

    Each message has at most one outgoing edge, to a lower uid. `origin` is the root of its chain.
    """
    small_graphs, large_graphs = _split_by_size(
        links.select("mailbox", "uid", "other"), max_edges_per_task
    )
    small_result = small_graphs.groupBy("mailbox").applyInArrow(
        _resolve_chain_roots, "mailbox string, uid bigint, origin bigint, hops bigint"
    )
    if large_graphs is None:
        return small_result

    # Pointer doubling: each iteration replaces a message's ancestor with that ancestor's ancestor.
    ancestors = large_graphs.selectExpr(
        "mailbox", "uid", "other as origin", "1L as hops"
    )
    while True:
        next_ancestors = ancestors.toDF("mailbox", "origin", "next", "more")
        joined = lookup_join(
            ancestors,
            next_ancestors,
            ["mailbox", "origin"],
            salt_by=["uid"],
            how="left",
        )
        joined = write_and_reread(joined)
        ancestors = joined.select(
            "mailbox",
            "uid",
            F.coalesce("next", "origin").alias("origin"),
            (joined.hops + F.zeroifnull("more")).alias("hops"),
        )
        if joined.filter("next is not null").isEmpty():
            return small_result.union(ancestors)


def _split_by_size(
    links: DataFrame, max_edges_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into those of mailboxes that fit in one task and the rest (None if all fit)."""
    links = materialize(links)
    edge_counts = links.groupBy("mailbox").count()
    oversized = materialize_with_stats(
        edge_counts.filter(F.col("count") > max_edges_per_task).select("mailbox")
    )
    if not oversized.count:
        return links, None
    return tuple(
        links.join(oversized.for_join(), "mailbox", how) for how in ("anti", "semi")
    )


def _union_find(links: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find(uid: int) -> int:
        while (parent_uid := parent.setdefault(uid, uid)) != uid:
            parent[uid] = uid = parent[parent_uid]
        return uid

    for uid, other in zip(links["uid"].to_pylist(), links["other"].to_pylist()):
        parent[find(uid)] = find(other)
    uids = list(parent)
    mailbox = pa.repeat(links["mailbox"][0], len(uids))
    return pa.table(
        {"mailbox": mailbox, "uid": uids, "component": [find(uid) for uid in uids]}
    )


def _resolve_chain_roots(links: pa.Table) -> pa.Table:
    roots_by_uid: dict[int, tuple[int, int]] = {}
    for uid, other in sorted(zip(links["uid"].to_pylist(), links["other"].to_pylist())):
        root, hops = roots_by_uid.get(other, (other, 0))
        roots_by_uid[uid] = (root, hops + 1)
    roots, hops = zip(*roots_by_uid.values())
    return pa.table(
        {
            "mailbox": links["mailbox"],
            "uid": list(roots_by_uid),
            "origin": roots,
            "hops": hops,
        }
    )
