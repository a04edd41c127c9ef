"""Mail traffic reports: ingestion, outcomes, senders, daily trends and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.clock import (
    message_time,
    to_office_date,
    to_office_time,
    truncate_to_seconds,
)
from mailsift.functions.headers import sender_address
from mailsift.functions.text import null_to_empty
from mailsift.operators.skew import top_per_group
from mailsift.operators.triage import ATTACHMENT, KEYWORD, is_rejected
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.scratch import materialize


def summarize_ingestion(raw_mail: DataFrame) -> DataFrame:
    """Return total, unread, failed and duplicate counts and the latest UID and arrival per mailbox."""
    failed = F.isnull("raw").alias("failed")
    deliveries = raw_mail.groupBy(*MESSAGE_KEY, "seen", "internal_ts", failed).count()
    return deliveries.groupBy("mailbox").agg(
        F.count("*").alias("messages"),
        F.count_if(~deliveries.seen).alias("unseen"),
        F.count_if("failed").alias("failed_fetches"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.max("uid").alias("highest_uid"),
        F.max("internal_ts").alias("last_arrival"),
    )


def summarize_outcomes(triaged_df: DataFrame) -> DataFrame:
    """Count messages by outcome and by the file name or keyword that caused a rejection."""
    outcomes = select_distinct_messages(
        triaged_df, "outcome", detail=null_to_empty("detail")
    )
    return outcomes.groupBy("outcome", "detail").agg(F.count("*").alias("messages"))


def build_sender_profiles(triaged_df: DataFrame) -> DataFrame:
    """Aggregate volume, mailbox count, rejections, top keyword and active period by sender address."""
    messages = select_distinct_messages(
        triaged_df,
        "outcome",
        "internal_ts",
        address=sender_address("sender"),
        keyword=F.when(triaged_df.outcome == KEYWORD, triaged_df.detail),
    )
    return messages.groupBy("address").agg(
        F.count("*").alias("messages"),
        F.count_distinct("mailbox").alias("mailboxes"),
        F.count_if(messages.outcome == ATTACHMENT).alias("rejected_attachment"),
        F.count_if(messages.outcome == KEYWORD).alias("rejected_keyword"),
        (F.count_if(is_rejected()) / F.count("*")).alias("reject_rate"),
        F.mode("keyword", deterministic=True).alias("top_keyword"),
        F.min("internal_ts").alias("first_arrival"),
        F.max("internal_ts").alias("last_arrival"),
    )


def compute_daily_trend(triaged_df: DataFrame) -> DataFrame:
    """Count messages and rejections per mailbox and arrival day, with 7-day rolling metrics.

    Gaps between active days are filled with zero counts.
    """
    active_days = (
        select_distinct_messages(
            triaged_df, day=to_office_date("internal_ts"), rejected=is_rejected()
        )
        .groupBy("mailbox", "day")
        .agg(F.count("*").alias("messages"), F.count_if("rejected").alias("rejected"))
    )
    # The windows run over each mailbox's daily aggregates, not its individual messages.
    daily_window = Window.partitionBy("mailbox").orderBy("day")
    gap_days = F.zeroifnull(F.datediff(F.lead("day").over(daily_window), "day") - 1)
    count_cols = ("messages", "rejected")
    return (
        active_days.withColumn("quiet_days", gap_days)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "mailbox",
            F.date_add("day", "later").alias("day"),
            *(
                F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(daily_window.rowsBetween(-6, 0))
                for name in count_cols
            }
        )
        .withColumn("reject_rate_7d", F.try_divide("rejected_7d", "messages_7d"))
    )


def summarize_late_arrivals(messages: DataFrame) -> DataFrame:
    """Return late, early and undated counts and the maximum arrival delay per message date."""
    delay = truncate_to_seconds(to_office_time("internal_ts")) - truncate_to_seconds(
        messages.sent_at
    )
    arrivals = select_distinct_messages(
        messages,
        day=message_time().cast("date"),
        arrival_day=to_office_date("internal_ts"),
        delay=delay.cast("bigint"),
    )
    return arrivals.groupBy("day").agg(
        F.count("*").alias("messages"),
        F.count_if(arrivals.delay.isNull()).alias("undated"),
        F.count_if(arrivals.arrival_day > arrivals.day).alias("late"),
        F.count_if(arrivals.arrival_day < arrivals.day).alias("early"),
        F.max("arrival_day").alias("last_arrival_day"),
        F.max("delay").alias("max_delay_seconds"),
    )


def sample_by_day_and_outcome(
    triaged_df: DataFrame, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a weighted stratified sample of up to `size` messages per arrival day and outcome.

    Sampling uses a hash of the key, so it is unaffected by row order, duplicates or task retries.
    """
    group_cols = ["arrival_day", "outcome"]
    messages = materialize(
        select_distinct_messages(
            triaged_df, "outcome", arrival_day=to_office_date("internal_ts")
        )
    )
    hashed_df = messages.withColumn("lot", F.xxhash64(*MESSAGE_KEY, F.lit(seed)))
    sampled_df = top_per_group(hashed_df, group_cols, ["lot", *MESSAGE_KEY], size)
    group_sizes = messages.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    weight = F.col("group_size") / F.least("group_size", F.lit(size))
    return sampled_df.join(group_sizes, group_cols).select(
        *group_cols,
        F.col("position").alias("slot"),
        *MESSAGE_KEY,
        "group_size",
        weight.alias("weight"),
    )
