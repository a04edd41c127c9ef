"""Reports on block list rule effectiveness and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.labels import CANDIDATE, OFFER, OTHER, latest_labels
from mailsift.operators.rule_table import (
    KEYWORD,
    RuleTable,
    deciding_rule,
    judge_by_hits,
    keyword_hits,
)
from mailsift.operators.triage import PASS
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages


def change_impact(
    messages: DataFrame, filter_rules: DataFrame, old_ruleset: str, new_ruleset: str
) -> DataFrame:
    """Count messages and mailboxes for each verdict transition from the old ruleset to the new."""
    classified = RuleTable(filter_rules, old_ruleset, new_ruleset).with_hits(messages)
    for prefix, ruleset in (("old", old_ruleset), ("new", new_ruleset)):
        classified = judge_by_hits(classified, ruleset).withColumns(
            {f"{prefix}_outcome": F.col("outcome"), f"{prefix}_rule": deciding_rule()}
        )
    transition_columns = ["old_outcome", "old_rule", "new_outcome", "new_rule"]
    return (
        select_distinct_messages(classified, *transition_columns)
        .groupBy(*transition_columns)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("mailbox").alias("mailboxes"),
        )
    )


def keyword_contributions(messages: DataFrame, rules: RuleTable) -> DataFrame:
    """Count total, first and exclusive message hits for each keyword rule in a single ruleset.

    `status` flags rules with no effect: 'empty', 'duplicate' (repeats an earlier rule), 'dead'
    (no hits) or 'shadowed' (an earlier rule always matches first). All others are 'active'.
    """
    hits = keyword_hits(messages, rules)
    hit_counts = (
        hits.select(
            F.size("hits").alias("met"),
            F.posexplode("hits.term").alias("place", "term"),
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("place") == 0).alias("first_hits"),
            F.count_if(F.col("met") == 1).alias("sole_hits"),
        )
    )
    is_keyword = F.col("kind") == KEYWORD
    earliest_rules = rules.effective.filter(is_keyword).select(
        "term", F.col("rule_id").alias("earliest")
    )
    is_earliest = F.col("rule_id") == F.col("earliest")
    status = (
        F.when(F.col("term") == "", "empty")
        .when(~is_earliest, "duplicate")
        .when(F.col("hits").isNull(), "dead")
        .when(F.col("first_hits") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.rules.filter(is_keyword)
        .join(earliest_rules.join(hit_counts, "term", "left"), "term", "left")
        .select(
            "rule_id",
            F.col("term").alias("keyword"),
            status.alias("status"),
            F.zeroifnull("hits").alias("hits"),
            F.zeroifnull(F.when(is_earliest, F.col("first_hits"))).alias("first_hits"),
            F.zeroifnull("sole_hits").alias("sole_hits"),
        )
    )


def accuracy_by_rule(classified: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Return review label counts and the error rate per outcome and rule.

    Errors are rejected offers (false positives) and passing candidate mail (false negatives).
    """
    verdicts = select_distinct_messages(classified, "outcome", rule=deciding_rule())
    labels = {"offers": OFFER, "candidates": CANDIDATE, "others": OTHER}
    error_count = F.when(F.col("outcome") == PASS, F.col("candidates")).otherwise(
        F.col("offers")
    )
    return (
        verdicts.join(latest_labels(review_labels), MESSAGE_KEY, "left")
        .groupBy("outcome", "rule")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("label") == label).alias(name)
                for name, label in labels.items()
            ),
        )
        .withColumn(
            "error_rate",
            F.try_divide(error_count, F.expr("offers + candidates + others")),
        )
    )
