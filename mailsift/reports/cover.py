"""Keyword list reduction using greedy set cover.

Messages are scanned once and aggregated into distinct hit sets with message counts. Distributed
jobs then iterate over that summary, selecting many rules per iteration, until every set is covered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.rule_table import RuleTable, keyword_hits
from mailsift.operators.skew import (
    MeasuredFrame,
    lookup_join,
    materialize_with_stats,
    with_running_aggregates,
)
from mailsift.storage.scratch import materialize, write_and_reread

_HIT_SET_COLUMNS = ["set_id", "rules", "messages"]


def greedy_cover(messages: DataFrame, rules: RuleTable) -> DataFrame:
    """Select keyword rules that reject the same messages as the full list, ranked by marginal gain.

    Each step selects the rule that matches the most uncovered messages. Ties go to the earlier rule.
    """
    matched_rules = F.transform("hits", lambda hit: hit.dropFields("ruleset", "kind"))
    matched_messages = keyword_hits(messages, rules).filter(F.size("hits") > 0)
    return greedy_cover_from_hit_sets(
        matched_messages.groupBy(matched_rules.alias("rules")).agg(
            F.count("*").alias("messages")
        )
    )


def greedy_cover_from_hit_sets(hit_sets: DataFrame) -> DataFrame:
    """Compute `greedy_cover` from pre-aggregated hit sets.

    Each row has a `rules` array of (rank, rule_id, term) structs and a `messages` count.
    """
    uncovered = materialize(
        hit_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    gains = materialize_with_stats(_compute_marginal_gains(uncovered))
    selections = []
    has_uncovered = F.expr("any(not picked)")
    while True:
        assignments = materialize_with_stats(
            _claims(uncovered, gains), has_uncovered, store=write_and_reread
        )
        selections.append(assignments.rows.filter("picked"))
        if not assignments.figures[0]:
            break
        uncovered = assignments.rows.filter("not picked").select(_HIT_SET_COLUMNS)
        gains = gains.narrowed(_compute_marginal_gains(uncovered))
    selected_rules = (
        reduce(DataFrame.union, selections)
        .selectExpr("rule.*", "gain as newly_covered")
        .distinct()
    )

    # Marginal gains never increase, so this sort reproduces the sequential greedy selection order.
    sort_keys = [F.desc("newly_covered"), "rank", "rule_id"]
    totals = {"round_no": F.lit(1), "total_covered": F.col("newly_covered")}
    return with_running_aggregates(
        selected_rules, [], sort_keys, F.sum, **totals
    ).select(
        F.col("round_no").cast("int"),
        "rule_id",
        F.col("term").alias("keyword"),
        "newly_covered",
        "total_covered",
    )


def _compute_marginal_gains(uncovered: DataFrame) -> DataFrame:
    """Count the uncovered messages each rule matches (`gain`) and matches exclusively (`sure`)."""
    exclusive_count = F.expr("if(size(rules) = 1, messages, 0) as alone")
    exploded = uncovered.select(
        F.explode("rules").alias("rule"), "messages", exclusive_count
    )
    return exploded.groupBy("rule").agg(
        F.sum("messages").alias("gain"), F.expr("sum(alone) sure")
    )


def _claims(uncovered: DataFrame, gains: MeasuredFrame) -> DataFrame:
    """Assign each hit set its highest-gain rule, marked `picked` if it ranks first in all its sets.

    No overlapping rule can be selected before such a rule, so its gain is final and all such rules
    can be selected in one iteration. A rule is also pruned from a set if its gain is below the gain
    guaranteed to another rule in that set while the set is uncovered. It cannot be the first to
    cover the set, and pruning it breaks up dependency chains between overlapping rules.
    """
    exploded = uncovered.select("set_id", "messages", F.explode("rules").alias("rule"))
    # Use a single aggregate so that both uses of `assignments` below share one shuffle.
    ranked_rules = F.expr(
        "sort_array(collect_list(struct(-gain as loss, rule, sure))) as rivals"
    )
    assignments = (
        lookup_join(exploded, gains, ["rule"], salt_by=["set_id"])
        .groupBy("set_id", "messages")
        .agg(ranked_rules)
        .selectExpr("*", "rivals[0].rule as rule", "-rivals[0].loss as gain")
        .withColumn("bar", F.expr("least(array_max(rivals.sure) + messages, gain)"))
        .withColumn("rules", F.expr("filter(rivals, rival -> -rival.loss >= bar).rule"))
    )
    assigned_counts = gains.narrowed(
        assignments.groupBy("rule").agg(F.sum("messages").alias("won"))
    )
    with_counts = lookup_join(
        assignments, assigned_counts, ["rule"], salt_by=["set_id"]
    )
    return with_counts.selectExpr(
        *_HIT_SET_COLUMNS, "rule", "gain", "won = gain as picked"
    )
