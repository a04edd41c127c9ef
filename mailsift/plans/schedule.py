"""Execute scheduled fetch runs over mail that has already been ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.schedule import Schedule, scheduled_selection
from mailsift.plans.fetch import take_in
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.mail_store import MailStore
from mailsift.storage.scratch import materialize

WAITING = "waiting"


def run_schedule(
    raw_mail: DataFrame,
    store: MailStore,
    schedule: Schedule,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Store each unread message once, timestamped with the first run that selects it.

    Returns (mailbox, uid, runs, first_run, last_run, outcome) for every unread message. Messages
    excluded from every run by the limit get the outcome 'waiting' and are not parsed.
    """
    store.require_writable()
    unread = raw_mail.filter(~raw_mail.seen)
    arrivals = select_distinct_messages(unread, "internal_ts")
    selected = scheduled_selection(arrivals, schedule)
    run_stats = materialize(arrivals.join(selected, MESSAGE_KEY, "left"))
    to_store = run_stats.filter("runs > 0").selectExpr(
        *arrivals.columns, "first_run as logged_at"
    )
    take_in(unread, store, rules, to_store)
    outcome = F.when(run_stats.runs > 0, F.col("outcome")).otherwise(WAITING)
    stored = store.mail.read().select(*MESSAGE_KEY, "outcome")
    return run_stats.join(stored, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY,
        F.zeroifnull("runs").alias("runs"),
        "first_run",
        "last_run",
        outcome.alias("outcome"),
    )
