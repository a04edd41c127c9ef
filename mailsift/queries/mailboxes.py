"""Queries that select ingested mail and track its flags without parsing message content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.clock import to_office_date
from mailsift.operators.flags import daily_backlog
from mailsift.operators.selection import DEFAULT_LIMIT, FetchOptions, eligible, newest
from mailsift.plans.mailbox_state import MailboxState, sync_flags
from mailsift.queries.settings import (
    FIRST_DAY,
    LAST_DAYS,
    LAST_FULL_DAY,
    RECENT_FROM,
    RUN_TIME,
)
from mailsift.reports.sketches import compute_size_quantiles
from mailsift.reports.traffic import summarize_ingestion
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages, read_table
from mailsift.storage.scratch import new_temp_path


def mailbox_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion per mailbox as a pre-run check that mail is arriving."""
    return summarize_ingestion(read_table(spark, data_dir, "raw_mail"))


def select_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select unread messages received on or after a cutoff date, with arrival day and size."""
    options = FetchOptions(RUN_TIME, since=RECENT_FROM, limit=0)
    return select_distinct_messages(
        eligible(read_table(spark, data_dir, "raw_mail"), options),
        "internal_ts",
        arrival_day=to_office_date("internal_ts"),
        size_bytes=F.length("raw").cast("bigint"),
    )


def select_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select read and unread messages in the lookback window, with their age in days."""
    options = FetchOptions(RUN_TIME, all_mail=True, days=LAST_DAYS, limit=0)
    return select_distinct_messages(
        eligible(read_table(spark, data_dir, "raw_mail"), options),
        "seen",
        "internal_ts",
        age_days=F.datediff(F.lit(options.run_day), to_office_date("internal_ts")),
    )


def newest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 messages per mailbox and the number excluded by the limit."""
    mail = read_table(spark, data_dir, "raw_mail").drop("raw")
    excluded_count = F.greatest(
        F.count_distinct("uid") - DEFAULT_LIMIT, F.lit(0)
    ).alias("left_out")
    return (
        newest(mail, DEFAULT_LIMIT)
        .join(mail.groupBy("mailbox").agg(excluded_count), "mailbox")
        .select(*MESSAGE_KEY, "position", "seen", "internal_ts", "left_out")
    )


def mailbox_flag_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge read, unread and delete events into mailbox state and return the remaining mail."""
    state = MailboxState(spark, new_temp_path(spark, "flags"))
    mail = read_table(spark, data_dir, "raw_mail")
    sync_flags(mail, read_table(spark, data_dir, "flag_changes"), state)
    return state.messages()


def unseen_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily unread backlog per mailbox and how much a default run would not fetch."""
    mail = read_table(spark, data_dir, "raw_mail")
    changes = read_table(spark, data_dir, "flag_changes")
    return daily_backlog(mail, changes, FIRST_DAY, LAST_FULL_DAY)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per mailbox for storage capacity planning."""
    return compute_size_quantiles(read_table(spark, data_dir, "raw_mail"))
