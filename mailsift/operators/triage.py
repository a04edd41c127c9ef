"""Mail triage: reject on a blocked attachment first, then on a blocked keyword, otherwise pass.

Triage is a projection. It preserves every row, needs no shuffle and also works on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.attachments import blockable_files, first_blocked_file
from mailsift.functions.binding import built_once
from mailsift.functions.bodies import matching_body
from mailsift.functions.text import find_substrings, build_search_text, string_array
from mailsift.operators.parsing import parse_mail
from mailsift.rules import DEFAULT_RULES, RuleSet

ATTACHMENT = "attachment"
KEYWORD = "keyword"
PASS = "pass"
SKIPPED = "skipped"
# Outcome for mail that passed the rules but was removed from the archive by a reviewer.
REVIEWER = "reviewer"


def is_rejected() -> Column:
    """Return whether a triaged message belongs on the review list."""
    return F.col("outcome").isin(ATTACHMENT, KEYWORD)


@built_once
def blocked_file(rules: RuleSet) -> Column:
    """Return the name of a parsed message's first blocked file, or null."""
    return first_blocked_file(
        blockable_files(F.col("nodes")), string_array(rules.extensions)
    )


@built_once
def blocked_keyword(rules: RuleSet) -> Column:
    """Return the first blocked keyword, in list order, found in the subject or body, or null."""
    text = build_search_text("subject", matching_body(), **rules.flags_that_matter)
    return F.get(find_substrings(text, string_array(rules.keywords)), 0)


def with_verdict(messages: DataFrame, file_name: Column, keyword: Column) -> DataFrame:
    """Add `outcome` and `detail` columns. A blocked file takes precedence over a keyword."""
    df = messages.withColumn("_file", file_name)
    df = df.withColumn("detail", F.coalesce("_file", keyword))
    outcome = (
        F.when(F.col("_file").isNotNull(), ATTACHMENT)
        .when(df.detail.isNotNull(), KEYWORD)
        .otherwise(PASS)
    )
    return df.withColumn("outcome", outcome).drop("_file")


def judge(messages: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Triage parsed mail, adding `outcome` and `detail` (the blocked file name or keyword)."""
    return with_verdict(messages, blocked_file(rules), blocked_keyword(rules))


def filter_passing(messages: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Return the parsed messages that pass the rules."""
    return (
        judge(messages, rules)
        .filter(F.col("outcome") == PASS)
        .drop("outcome", "detail")
    )


def judge_raw(raw_mail: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Parse and triage raw mail. A failed fetch gets the outcome 'skipped'."""
    return judge_fetched(parse_mail(raw_mail), rules)


def judge_fetched(parsed: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Triage the output of `parse_mail`. A failed fetch gets the outcome 'skipped'."""
    triaged = judge(parsed, rules)
    return triaged.withColumns(
        {
            "outcome": F.when(triaged.fetched, triaged.outcome).otherwise(SKIPPED),
            "detail": F.when(triaged.fetched, triaged.detail),
        }
    )
