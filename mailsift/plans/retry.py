"""Release quarantined mail after a successful refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import to_office_time, truncate_to_seconds
from mailsift.operators.skew import materialize_with_stats
from mailsift.operators.triage import judge_raw
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.mail_store import MailStore
from mailsift.storage.scratch import materialize


def retry_quarantined(
    store: MailStore, refetches: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Triage and release each quarantined message using its earliest successful refetch.

    Returns (mailbox, uid, attempts, refetch_id, recovered_at) for the messages that were in
    quarantine at the start. Refetches of other messages are ignored.
    """
    quarantined = store.quarantine().select(*MESSAGE_KEY, "internal_ts")
    retry_status = quarantined.join(
        first_successful_refetches(refetches), MESSAGE_KEY, "left"
    ).fillna({"attempts": 0})
    retry_status = materialize(retry_status)
    logged_at = truncate_to_seconds(to_office_time("recovered_at"))
    release_from_quarantine(
        store, refetches, retry_status.withColumn("logged_at", logged_at), rules
    )
    return retry_status.drop("internal_ts")


def first_successful_refetches(refetches: DataFrame) -> DataFrame:
    """Count each message's refetch attempts and find the earliest successful one.

    Returns (mailbox, uid, attempts, refetch_id, recovered_at). The last two columns are null if
    every attempt failed.
    """
    success = F.when(F.isnotnull("raw"), F.struct("fetched_at", "refetch_id"))
    return (
        refetches.select(*MESSAGE_KEY, "refetch_id", success.alias("success"))
        .distinct()
        .groupBy(*MESSAGE_KEY)
        .agg(F.count("*").alias("attempts"), F.min("success").alias("first"))
        .selectExpr(
            *MESSAGE_KEY,
            "attempts",
            "first.refetch_id",
            "first.fetched_at recovered_at",
        )
    )


def release_from_quarantine(
    store: MailStore, refetches: DataFrame, recoveries: DataFrame, rules: RuleSet
) -> None:
    """Triage the refetches listed in `recoveries`, move them out of quarantine and publish.

    Rows with a null `refetch_id`, `internal_ts` or `logged_at` are ignored.
    """
    to_release = materialize_with_stats(
        recoveries.select("refetch_id", "internal_ts", "logged_at").dropna()
    )
    if to_release.count:
        attempts = (
            refetches
            if to_release.is_small
            else refetches.dropDuplicates(["refetch_id"])
        )
        store.move(judge_raw(attempts.join(to_release.for_join(), "refetch_id"), rules))
    store.publish()
