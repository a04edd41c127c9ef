"""Reports on message content: attachments, charsets and noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.attachments import IMAGE_EXTENSIONS, named_files
from mailsift.functions.bodies import readable_body
from mailsift.functions.noise import DEFAULT_NOISE_RULES, NoiseRule
from mailsift.functions.text import REPLACEMENT_CHARACTER, null_to_empty, strip
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages


def extension_profile(messages: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Count files, messages, images and blocked files per file extension."""
    is_blocked = F.col("extension").isin(
        sorted(set(rules.extensions) - set(IMAGE_EXTENSIONS))
    )
    return (
        select_distinct_messages(messages, files=named_files(messages.nodes))
        .select(*MESSAGE_KEY, F.inline("files"))
        .groupBy(*MESSAGE_KEY, "extension")
        .agg(F.count("*").alias("files"), F.count_if("is_image").alias("images"))
        .groupBy("extension")
        .agg(
            F.sum("files").alias("files"),
            F.count("*").alias("messages"),
            F.sum("images").alias("image_files"),
        )
        .withColumn(
            "blocked_files",
            F.when(is_blocked, F.expr("files - image_files")).otherwise(0),
        )
    )


def charset_usage(parsed: DataFrame) -> DataFrame:
    """Summarize usage per declared charset and transfer encoding.

    Counts text nodes, messages, nodes with decoding errors and successfully decoded characters.
    """

    def build_node_stats(node: Column, transfer_encoding: Column) -> Column:
        stats = F.struct(
            null_to_empty(node.charset).alias("charset"),
            transfer_encoding.alias("transfer_encoding"),
            node.text.contains(REPLACEMENT_CHARACTER).alias("damaged"),
            F.length(F.replace(node.text, F.lit(REPLACEMENT_CHARACTER))).alias("chars"),
        )
        return F.when(node.text.isNotNull(), stats)

    group_columns = ["charset", "transfer_encoding"]
    node_stats = F.array_compact(
        F.zip_with("nodes", "transfer_encodings", build_node_stats)
    )
    return (
        select_distinct_messages(parsed, texts=node_stats)
        .select(*MESSAGE_KEY, F.inline("texts"))
        .groupBy(*MESSAGE_KEY, *group_columns)
        .agg(
            F.count("*").alias("nodes"),
            F.count_if("damaged").alias("damaged"),
            F.sum("chars").alias("chars"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("nodes").alias("nodes"),
            F.count("*").alias("messages"),
            F.sum("damaged").alias("damaged_nodes"),
            F.sum("chars").alias("chars"),
        )
    )


def noise_impact(
    messages: DataFrame, rules: Sequence[NoiseRule] = DEFAULT_NOISE_RULES
) -> DataFrame:
    """Count changed messages, removed characters and bodies cut by over half, per cleaning step.

    The rules only delete text, so all metrics can be derived from the body length after each step.
    """
    steps = [*((rule.name, rule) for rule in rules), ("trim", strip)]
    bodies = messages.select(*MESSAGE_KEY, readable_body().alias("text"))
    bodies = bodies.withColumn("lengths", F.array(F.length("text")))
    for _, step in steps:
        bodies = bodies.withColumn("text", step(bodies.text))
        bodies = bodies.withColumn(
            "lengths", F.array_append("lengths", F.length("text"))
        )

    def build_step_metrics(step_number: int, name: str) -> Column:
        length_before = F.col("lengths")[step_number - 1]
        removed_chars = length_before - F.col("lengths")[step_number]
        return F.struct(
            F.lit(step_number).alias("step"),
            F.lit(name).alias("rule"),
            F.count_if(removed_chars > 0).alias("changed"),
            F.zeroifnull(F.sum(removed_chars)).alias("removed_chars"),
            F.count_if(removed_chars > length_before / 2).alias("gutted"),
        )

    metrics = F.array(
        *(build_step_metrics(i, name) for i, (name, _) in enumerate(steps, 1))
    )
    return (
        select_distinct_messages(bodies, "lengths")
        .agg(metrics.alias("effects"))
        .select(F.inline("effects"))
    )
