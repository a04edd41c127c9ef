"""Classify each message using the rule file in effect for its mailbox when it arrived."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.attachments import blockable_files, first_blocked_file
from mailsift.functions.bodies import matching_body
from mailsift.functions.text import find_substrings, build_search_text, string_array
from mailsift.operators.skew import as_of_join
from mailsift.operators.triage import with_verdict
from mailsift.rules import DEFAULT_RULES, FLAG_NAMES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, deduplicate_messages


def judge_by_rule_files(
    messages: DataFrame, rule_files: DataFrame, fallback: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return (mailbox, uid, config_id, outcome, detail) per message, given parsed rule files.

    Rule files grow with the number of mailboxes, so they are not broadcast. An as-of join on just
    the keys and arrival times finds each message's rule file. The searchable text is then joined
    to its rules in a single, evenly distributed shuffle.
    """
    versions = rule_files.filter("valid").select(
        "mailbox",
        F.col("saved_at").alias("internal_ts"),
        F.struct("config_id", "extensions", "keywords", *FLAG_NAMES).alias("rules"),
    )
    arrivals = deduplicate_messages(messages.select(*MESSAGE_KEY, "internal_ts"))
    active_rules = as_of_join(arrivals, versions, ["mailbox"], "internal_ts", "rules")
    fallback_rules = F.struct(
        F.lit(None).cast("bigint").alias("config_id"),
        string_array(fallback.extensions).alias("extensions"),
        string_array(fallback.keywords).alias("keywords"),
        *(
            F.lit(value).alias(name)
            for name, value in asdict(fallback.normalization).items()
        ),
    )
    searchable = messages.select(
        *MESSAGE_KEY,
        "subject",
        matching_body().alias("body"),
        blockable_files(messages.nodes).alias("files"),
    )
    mail = deduplicate_messages(searchable).join(
        active_rules.select(
            *MESSAGE_KEY, F.coalesce("rules", fallback_rules).alias("rules")
        ),
        MESSAGE_KEY,
    )
    text = build_search_text(
        "subject", "body", **{name: mail.rules[name] for name in FLAG_NAMES}
    )
    classified = with_verdict(
        mail,
        first_blocked_file(mail.files, mail.rules.extensions),
        F.get(find_substrings(text, mail.rules.keywords), 0),
    )
    return classified.select(*MESSAGE_KEY, "rules.config_id", "outcome", "detail")
