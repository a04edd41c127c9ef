"""Find repeats in periodic text without reading or enumerating each occurrence.

A run of n identical bytes or lines has about n maximal repeats with n * n / 2 occurrences. Runs are
detected from suffixes whose shared prefix occurrences overlap or are adjacent: the distance between
them is a period of that prefix. Each suffix stays periodic for some number of bytes, its `reach`,
and two suffixes with different reaches diverge where the shorter reach ends. The interval tree
therefore has a single path with one node per reach, and a node's occurrences within a run are
evenly spaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.llm.frames import join_lookup, stored
from mailsift.llm.suffix_reads import (
    OUT_OF_BOUNDS,
    POSITION_COLUMNS,
    REPEAT_COLUMNS,
    byte_at,
    filter_left_diverse,
    read_texts,
    has_distinct_bytes,
)
from mailsift.operators.skew import materialize_with_stats


def skip_runs(
    texts: DataFrame, suffixes: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Return the repeats along periodic prefixes, if any, and the suffixes left to process.

    `suffixes` must contain every occurrence of each of its prefixes. Suffixes with a periodic
    prefix are returned under an extended prefix that ends with the byte that breaks the period.
    """
    gap = F.col("start") - F.lag("start").over(_reading_order_window())
    period_candidates = suffixes.withColumn("period", gap).filter("period <= depth")
    min_periods = period_candidates.groupBy("prefix").agg(
        F.min("period").alias("period")
    )
    periods = materialize_with_stats(min_periods, store=stored)
    if not periods.count:
        return [], suffixes

    with_period = join_lookup(suffixes, periods, ["prefix"], "left")
    runs = stored(
        read_texts(
            texts,
            _find_runs(with_period.filter("period is not null")),
            _with_run_boundaries,
        )
    )
    run_suffixes = runs.selectExpr(
        "*", "explode(sequence(head, tail, period)) as start"
    ).selectExpr(
        "*", "stop - start as reach", "if(start = head, before, within) as left"
    )
    extended = run_suffixes.filter(F.col("after") != OUT_OF_BOUNDS).selectExpr(
        *POSITION_COLUMNS,
        "left",
        "unhex(sha2(concat(prefix, binary(concat(reach, ':', after))), 256)) as prefix",
        "reach + 1 as depth",
    )
    non_periodic = with_period.filter("period is null").drop("period")
    return [_occurrences(run_suffixes)], non_periodic.unionByName(
        filter_left_diverse(extended)
    )


def _reading_order_window() -> WindowSpec:
    return Window.partitionBy("doc_id", "prefix").orderBy("start")


def _find_runs(suffixes: DataFrame) -> DataFrame:
    """Find the first (`head`) and last (`tail`) offset of each run of suffixes one period apart."""
    origin = F.col("start") - F.row_number().over(_reading_order_window()) * F.col(
        "period"
    )
    return (
        suffixes.withColumn("origin", origin)
        .groupBy("doc_id", "prefix", "depth", "period", "origin")
        .agg(F.min("start").alias("head"), F.max("start").alias("tail"))
    )


def _with_run_boundaries(data: Column, run: Column) -> Column:
    """Return the run with its end offset (`stop`) and the bytes bordering its suffixes.

    The run must end within one period after the tail's prefix; otherwise another suffix would
    follow the tail.
    """
    prefix_end = (run["tail"] + run["depth"]).cast("int")
    period = run["period"].cast("int")
    mismatches = F.filter(
        F.sequence(prefix_end, prefix_end + period - 1),
        lambda pos: F.substring(data, pos + 1, 1)
        != F.substring(data, pos + 1 - period, 1),
    )
    return let(
        F.get(mismatches, 0),
        lambda stop: F.struct(
            *(run[name].alias(name) for name in ("prefix", "period", "head", "tail")),
            stop.alias("stop"),
            byte_at(data, run["head"] - 1).alias("before"),
            byte_at(data, run["tail"] - 1).alias("within"),
            byte_at(data, stop).alias("after"),
        ),
    )


def _maximal_repeats(run_suffixes: DataFrame) -> DataFrame:
    """Return the nodes on each prefix's path that cannot be extended left or right.

    The node count of a path is bounded by the byte length of the longest run, regardless of how
    many runs share the prefix.
    """
    nodes = run_suffixes.groupBy(
        "prefix", "period", F.col("reach").alias("length")
    ).agg(
        F.count("*").alias("ending"),
        F.min("left").alias("least"),
        F.max("left").alias("greatest"),
        has_distinct_bytes(F.count("*"), F.min("after"), F.max("after")).alias("forks"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
    )
    subtree_window = Window.partitionBy("prefix").orderBy(F.desc("length"))
    count = F.sum("ending").over(subtree_window)
    subtree_stats = {
        "occurrences": count,
        "diverse": has_distinct_bytes(
            count,
            F.min("least").over(subtree_window),
            F.max("greatest").over(subtree_window),
        ),
        "first": F.min("first").over(subtree_window),
    }
    return (
        nodes.withColumns(subtree_stats)
        .filter("diverse and (forks or occurrences > ending)")
        .selectExpr(
            "prefix",
            "length div period as turns",
            "first.doc_id as first_doc_id",
            "first.start as first_start",
            "length",
            "occurrences",
        )
    )


def _occurrences(run_suffixes: DataFrame) -> DataFrame:
    """Return one row per repeat and run, built from the run's last suffix with enough reach."""
    candidates = run_suffixes.selectExpr(
        "*", "explode(array(reach div period - 1, reach div period)) turns"
    )
    return (
        join_lookup(candidates, _maximal_repeats(run_suffixes), ["prefix", "turns"])
        .filter("length <= reach and reach < length + period")
        .selectExpr(
            *REPEAT_COLUMNS,
            "doc_id",
            "head as start",
            "if(start = head, 0, period) as period",
            "(start - head) div period + 1 as count",
        )
    )
