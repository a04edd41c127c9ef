"""Queries that classify parsed mail and other text by default rules, a rule table or rule files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.attachments import file_extension, has_attachments
from mailsift.functions.text import null_to_empty
from mailsift.operators import triage
from mailsift.operators.rule_history import judge_by_rule_files
from mailsift.operators.rule_table import (
    blocked_attachments,
    keyword_hits,
    screen_texts,
)
from mailsift.plans.imports import validate_rule_files
from mailsift.queries.inputs import load_current_rules, load_parsed_mail
from mailsift.queries.settings import EXTENDED_KEYWORDS
from mailsift.reports.traffic import summarize_outcomes
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, read_table
from mailsift.storage.scratch import new_temp_path


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes for unread mail, breaking down rejections by attachment or keyword."""
    unread = load_parsed_mail(spark, data_dir).filter("not seen")
    return summarize_outcomes(triage.judge(unread))


def triage_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each row under the default rules."""
    classified = triage.judge(load_parsed_mail(spark, data_dir))
    return classified.select(
        *MESSAGE_KEY,
        (classified.outcome == triage.PASS).alias("pass_through"),
        "outcome",
        F.when(triage.is_rejected(), classified.outcome).alias("reason"),
        "detail",
        null_to_empty("subject").alias("subject"),
    )


def triage_by_rule_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message using its mailbox's rule file as of the arrival time."""
    files = read_table(spark, data_dir, "rule_files", spread=True)
    rule_files = validate_rule_files(files, new_temp_path(spark, "rule-files"))
    return judge_by_rule_files(read_table(spark, data_dir, "messages"), rule_files)


def blocked_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each row has attachments, and its first file with a blocked extension."""
    attachment_checks = read_table(spark, data_dir, "messages").select(
        *MESSAGE_KEY,
        has_attachments(F.col("nodes")).alias("has_attachments"),
        triage.blocked_file(DEFAULT_RULES).alias("blocked_file"),
    )
    return attachment_checks.withColumn(
        "extension", file_extension(attachment_checks.blocked_file)
    )


def blocked_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first blocked keyword, ignoring character width, kana script and case."""
    keyword = triage.blocked_keyword(RuleSet.of(keywords=EXTENDED_KEYWORDS))
    messages = load_parsed_mail(spark, data_dir)
    return messages.select(*MESSAGE_KEY, keyword.alias("keyword"))


def blocked_attachment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message's attachments against the blocked extensions in the rule table."""
    messages = read_table(spark, data_dir, "messages")
    return blocked_attachments(messages, load_current_rules(spark, data_dir))


def blocked_keyword_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first keyword hit in the rule table and its matched keyword count."""
    messages = load_parsed_mail(spark, data_dir)
    first_hit = F.get("hits", 0)
    return keyword_hits(messages, load_current_rules(spark, data_dir)).select(
        *MESSAGE_KEY,
        first_hit.rule_id.alias("rule_id"),
        first_hit.term.alias("keyword"),
        F.size("hits").alias("keywords_hit"),
    )


def document_keyword_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen long documents against the blocked keywords in the rule table."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return screen_texts(
        documents, "doc_id", "text", load_current_rules(spark, data_dir)
    )
