"""Execute the fetch runs listed in a requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.requests import (
    DONE,
    DRY_RUN,
    select_requested,
    validate_requests,
)
from mailsift.plans.fetch import take_in
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.mail_store import ARCHIVE, QUARANTINE, REVIEW, MailStore


def run_requests(
    requests: DataFrame,
    raw_mail: DataFrame,
    store: MailStore,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Store the messages selected by valid requests and return a report row for every request.

    A request sees only mail that had arrived by the request time. Each message is parsed and
    stored once, even if several requests select it. A dry run selects messages without storing
    them. An invalid request is reported with its `status` and null counts.
    """
    store.require_writable()
    validated = validate_requests(requests, raw_mail)
    selection = select_requested(
        validated, select_distinct_messages(raw_mail, "seen", "internal_ts")
    )
    take_in(raw_mail, store, rules, selection.wanted())

    stored = store.mail.read().select(*MESSAGE_KEY, "store")
    store_by_metric = {"saved": ARCHIVE, "rejected": REVIEW, "skipped": QUARANTINE}
    conditions = {
        name: F.col("store") == store_name
        for name, store_name in store_by_metric.items()
    }
    counts = selection.count(stored, **conditions)
    is_valid = F.col("status").isin(DONE, DRY_RUN)
    return (
        validated.select("request_id", "status")
        .join(selection.sizes(), "request_id", "left")
        .join(counts, "request_id", "left")
        .withColumns(
            {
                name: F.when(is_valid, F.zeroifnull(name))
                for name in ("selected", *conditions)
            }
        )
    )
