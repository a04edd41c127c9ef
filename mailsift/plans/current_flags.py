"""Fetch runs that select mail by its read and delete flags as of each run's time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.flags import unread_spans
from mailsift.operators.schedule import Schedule, newest_in_each_run
from mailsift.operators.selection import DEFAULT_LIMIT
from mailsift.operators.triage import SKIPPED
from mailsift.plans.fetch import take_in
from mailsift.plans.retry import first_successful_refetches, release_from_quarantine
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.mail_store import MailStore
from mailsift.storage.scratch import materialize


def run_by_flags(
    raw_mail: DataFrame,
    flag_changes: DataFrame,
    refetches: DataFrame,
    store: MailStore,
    run_time: datetime,
    limit: int = DEFAULT_LIMIT,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Triage each mailbox's latest unread, undeleted mail as of `run_time` in a single run."""
    schedule = Schedule(run_time.date(), run_time.date(), (run_time.time(),), limit)
    return run_schedule_by_flags(
        raw_mail, flag_changes, refetches, store, schedule, rules
    )


def run_schedule_by_flags(
    raw_mail: DataFrame,
    flag_changes: DataFrame,
    refetches: DataFrame,
    store: MailStore,
    schedule: Schedule,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Apply all scheduled runs in one pass, leaving the store as if they had run sequentially.

    Each run sees the mail, flag changes and refetches as of its run time. Already stored and
    unfetchable mail counts toward its limit, so older mail is selected as newer mail is read or
    deleted. A failed fetch stays in quarantine until a run selects it after a successful refetch.
    Stored mail is never removed.

    Returns one row per selected message with its number of `runs`, `first_run`, `stored_run` (if
    any), and its `outcome`, `detail` and `target` as read back from the store.
    """
    store.require_writable()
    unread_intervals = unread_spans(
        raw_mail, flag_changes, schedule.next_run, schedule.runs
    )
    selected = materialize(
        newest_in_each_run(unread_intervals, schedule)
        .groupBy(*MESSAGE_KEY, "internal_ts")
        .agg(
            F.collect_list("run").alias("runs"),
            schedule.time_of(F.min("run")).alias("logged_at"),
        )
    )
    take_in(raw_mail, store, rules, selected.drop("runs"))

    runs_after_recovery = F.filter(
        "runs", lambda run: run >= schedule.next_run("recovered_at")
    )
    recoveries = (
        selected.join(store.quarantine(), MESSAGE_KEY, "left_semi")
        .join(
            first_successful_refetches(refetches).filter("refetch_id is not null"),
            MESSAGE_KEY,
        )
        .withColumn("logged_at", schedule.time_of(F.array_min(runs_after_recovery)))
    )
    release_from_quarantine(store, refetches, recoveries, rules)

    run_stats = selected.selectExpr(
        *MESSAGE_KEY, "bigint(size(runs)) runs", "logged_at first_run"
    )
    stored_run = F.when(F.col("outcome") != SKIPPED, F.col("logged_at")).alias(
        "stored_run"
    )
    outputs = store.outputs().select(
        *MESSAGE_KEY, stored_run, "outcome", "detail", "target"
    )
    return run_stats.join(outputs, MESSAGE_KEY)
