"""Triage and store parsed mail using the central blocklists, and reprocess it when they change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import wall_clock_literal
from mailsift.operators.message_set import MessageSet
from mailsift.operators.rule_table import judge_by_ruleset
from mailsift.operators.triage import PASS
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.mail_store import MailStore, require_stored_once


def retriage(
    messages: DataFrame,
    store: MailStore,
    filter_rules: DataFrame,
    ruleset: str,
    run_time: datetime,
) -> DataFrame:
    """Update the archive and the review list to match a fresh run under `ruleset`.

    Only messages whose verdict differs from the stored one are written. Returns their
    (mailbox, uid, change), where `change` is 'added', 'released' (moved to the archive),
    'withdrawn' (removed from the archive) or 'restated' (rejected for a different reason). Call
    `MailStore.publish` afterwards to publish the new decisions.
    """
    messages = store.retained(messages)
    timestamped = messages.withColumn("logged_at", wall_clock_literal(run_time))
    triaged = judge_by_ruleset(timestamped, filter_rules, ruleset)
    if not store.mail.exists():
        store.add(triaged)
        return select_distinct_messages(messages).withColumn("change", F.lit("added"))

    existing = store.mail.read().select(
        *MESSAGE_KEY, F.struct("outcome", "detail").alias("before")
    )
    changed = MessageSet(
        select_distinct_messages(triaged, "internal_ts", "outcome", "detail")
        .join(existing, MESSAGE_KEY, "left")
        .filter(~F.struct("outcome", "detail").eqNullSafe(F.col("before")))
    )
    if changed.count:
        store.move(changed.pick(timestamped))
    require_stored_once(messages, store.mail.read())
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("outcome") == PASS, "released")
        .when(F.col("before.outcome") == PASS, "withdrawn")
        .otherwise("restated")
    )
    return changed.rows.select(*MESSAGE_KEY, change.alias("change"))
