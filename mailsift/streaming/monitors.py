"""Streaming metrics for incoming mail.

Each monitor is a streaming aggregation whose totals are kept in Spark's state store. After every
batch, the day partitions containing changed rows are overwritten. Rows hold totals rather than
increments, so the writes are idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.clock import floor_to, message_time, to_office_date
from mailsift.functions.headers import sender_address
from mailsift.operators.copies import first_deliveries
from mailsift.operators.skew import lookup_join, materialize_with_stats
from mailsift.operators.triage import judge, is_rejected
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.dataset import Dataset, partition_by_columns, partition_by_day
from mailsift.storage.scratch import materialize
from mailsift.streaming.runtime import Trigger


class Monitor:
    """Base class for jobs that keep a table in sync with `aggregate` over a parsed mail stream.

    The table is partitioned by the day of the `dated_by` timestamp, or by `day` if that is unset.
    """

    schema: str
    key: list[str]
    dated_by: str | None = None

    def __init__(self, spark: SparkSession, path: str, rules: RuleSet = DEFAULT_RULES):
        partitioning = (
            partition_by_day(self.dated_by)
            if self.dated_by
            else partition_by_columns("day")
        )
        self.table = Dataset(spark, path, self.schema, self.key, partitioning)
        self.rules = rules

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Build the streaming aggregation that produces the table's rows from parsed mail."""
        raise NotImplementedError

    def start(self, messages: DataFrame, trigger: Trigger) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        return trigger.for_each_batch(self.aggregate(messages), self.publish, "update")

    def publish(self, updates: DataFrame) -> None:
        """Upsert the rows updated by a batch."""
        self.table.upsert(updates)

    def read(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return self.table.read()


class HourlyOutcomes(Monitor):
    """Total and unread message counts per arrival hour and outcome."""

    schema = """window_start timestamp, window_end timestamp, outcome string, messages bigint,
        unseen bigint"""
    key = ["window_start", "outcome"]
    dated_by = "window_start"

    def aggregate(self, messages: DataFrame) -> DataFrame:
        classified = judge(messages, self.rules).select(
            *MESSAGE_KEY, "internal_ts", "seen", "outcome"
        )
        return (
            first_deliveries(classified)
            .groupBy(F.window("internal_ts", "1 hour"), "outcome")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~F.col("seen")).alias("unseen"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )


class DailyTotals(Monitor):
    """Saved and rejected counts per mailbox and message date. Late mail updates earlier days."""

    schema = "mailbox string, day date, saved bigint, rejected bigint, last_arrival timestamp"
    key = ["mailbox", "day"]

    def aggregate(self, messages: DataFrame) -> DataFrame:
        day = message_time().cast("date").alias("day")
        classified = judge(messages, self.rules).select(
            *MESSAGE_KEY, "internal_ts", day, "outcome"
        )
        return (
            first_deliveries(classified)
            .groupBy("mailbox", "day")
            .agg(
                F.count_if(~is_rejected()).alias("saved"),
                F.count_if(is_rejected()).alias("rejected"),
                F.max("internal_ts").alias("last_arrival"),
            )
        )


class SenderBursts(Monitor):
    """Detect mass mailings by sessionizing each sender's mail with an inactivity timeout of `gap`.

    A built-in session window would send all of a sender's rows to one task and could not be updated
    by late mail without a watermark. The stream therefore aggregates into time slots of length
    `gap`, which cannot contain a session boundary. Each batch recomputes and stores the sessions
    that its slots affect.
    """

    schema = """address string, slot timestamp, mailbox string, first_arrival timestamp,
        last_arrival timestamp, messages bigint"""
    key = ["address", "slot", "mailbox"]
    dated_by = "slot"
    gap = timedelta(minutes=30)
    least_messages = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/slots")
        schema = """address string, first_arrival timestamp, last_arrival timestamp,
            messages bigint, mailboxes bigint"""
        key = ["address", "first_arrival"]
        self.runs = Dataset(
            spark, f"{path}/runs", schema, key, partition_by_day("last_arrival")
        )
        self._gap_micros = self.gap // timedelta(microseconds=1)

    def aggregate(self, messages: DataFrame) -> DataFrame:
        arrivals = messages.select(
            *MESSAGE_KEY, "internal_ts", sender_address("sender").alias("address")
        )
        slot = F.timestamp_micros(
            floor_to(F.unix_micros("internal_ts"), self._gap_micros)
        )
        return (
            first_deliveries(arrivals.filter("address != ''"))
            .withColumn("slot", slot)
            .groupBy(*self.key)
            .agg(
                F.min("internal_ts").alias("first_arrival"),
                F.max("internal_ts").alias("last_arrival"),
                F.count("*").alias("messages"),
            )
        )

    def publish(self, updates: DataFrame) -> None:
        """Upsert the updated slots and the sessions that they start, extend or merge."""
        updates = self.table.upsert(updates)
        gap = self._gap_micros
        batch_bounds = materialize_with_stats(
            updates.groupBy("address").agg(*_time_bounds()),
            _day_from_micros(F.min("since") - gap),
        )
        if not batch_bounds.count:
            return
        recent_sessions = self.runs.read(self.runs.days_between(*batch_bounds.figures))
        affected_sessions = materialize(
            lookup_join(
                recent_sessions, batch_bounds, ["address"], salt_by=["first_arrival"]
            )
            .filter(F.unix_micros("last_arrival") >= F.col("since") - gap)
            .filter(F.unix_micros("first_arrival") <= F.col("until") + gap)
            .select("address", "first_arrival", "last_arrival")
        )
        recompute_bounds = (
            affected_sessions.union(updates.select(affected_sessions.columns))
            .groupBy("address")
            .agg(*_time_bounds())
        )
        self.runs.upsert(self._chain(recompute_bounds), instead_of=affected_sessions)

    def read(self) -> DataFrame:
        """Return (address, first_arrival, last_arrival, messages, mailboxes) per burst so far."""
        return self.runs.read().filter(F.col("messages") >= self.least_messages)

    def _chain(self, bounds: DataFrame) -> DataFrame:
        """Sessionize each address from `since` to `until`. No session may cross these bounds."""
        bounds = materialize_with_stats(
            bounds,
            _day_from_micros(F.min("since") - self._gap_micros),
            _day_from_micros(F.max("until")),
        )
        slots = self.table.read(self.table.days_between(*bounds.figures))
        activity = materialize(
            lookup_join(slots, bounds, ["address"], self.key)
            .filter("unix_micros(first_arrival) between since and until")
            .drop("since", "until")
        )
        time_aggs = (
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        # The window runs over slots, which bounds the number of rows per address and day.
        window = Window.partitionBy("address").orderBy("slot")
        idle_micros = F.unix_micros("first_arrival") - F.unix_micros(
            F.lag("last_arrival").over(window)
        )
        session_ids = (
            activity.groupBy("address", "slot")
            .agg(*time_aggs)
            .withColumn("opens", idle_micros > self._gap_micros)
            .select("address", "slot", F.count_if("opens").over(window).alias("run"))
        )
        count_aggs = F.sum("messages").alias("messages"), F.count_distinct(
            "mailbox"
        ).alias("mailboxes")
        sessionized = lookup_join(
            activity, session_ids, ["address", "slot"], salt_by=["mailbox"]
        )
        return (
            sessionized.groupBy("address", "run")
            .agg(*time_aggs, *count_aggs)
            .drop("run")
        )


def _time_bounds() -> tuple[Column, Column]:
    first = F.unix_micros("first_arrival")
    last = F.unix_micros("last_arrival")
    return F.min(first).alias("since"), F.max(last).alias("until")


def _day_from_micros(micros: Column) -> Column:
    return to_office_date(F.timestamp_micros(micros)).cast("string")
