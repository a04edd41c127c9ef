"""Unread counts and read latency, computed from flag changes that may arrive out of order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mailsift.functions.clock import to_office_date
from mailsift.operators.flags import SEEN, to_flag_events
from mailsift.operators.skew import lookup_join, materialize_with_stats
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.dataset import Dataset, partition_by_day
from mailsift.streaming.runtime import Trigger, read_landing_stream

# Messages in a mailbox share a state row if their uids differ only in this many low-order bits.
BLOCK_BITS = 12
# Number of mailbox hash buckets used to partition the counts table.
MAILBOX_GROUPS = 16

_COUNT_COLUMNS = ["unread_count", "read_count", "deleted_count"]
_COUNTS_SCHEMA = "mailbox string, block bigint, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
# Per-message state, all bigints. The event with the highest (rank, changed_at, change_id) sets
# `seen`. Rank is 2 for a flag change, 1 for the initial flag and 0 for a deletion.
_STATE_COLUMNS = ["uid", "rank", "changed_at", "change_id", "seen", "landed", "deleted"]
_READS_SCHEMA = "mailbox string, uid bigint, read_at timestamp"
_LATENCY_SCHEMA = "mailbox string, uid bigint, internal_ts timestamp, read_at timestamp"


class UnreadCounts:
    """Unread, read and deleted message counts per mailbox, updated after every batch.

    Flags are kept in the stream's keyed state, in blocks of consecutive uids. A batch updates only
    the blocks containing its messages and writes their totals, so the writes are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tracked = f"{path}/tracked"
        partitioning = {"part": F.pmod(F.xxhash64("mailbox"), F.lit(MAILBOX_GROUPS))}
        self.table = Dataset(
            spark, f"{path}/counts", _COUNTS_SCHEMA, ["mailbox", "block"], partitioning
        )

    def track(self, messages: DataFrame) -> None:
        """Register messages with their initial flags, to be counted from the next batch on."""
        select_distinct_messages(messages, "seen").write.parquet(
            self.tracked, mode="append"
        )

    def start(self, changes: DataFrame, trigger: Trigger) -> StreamingQuery:
        """Apply a stream of flag changes, holding each in state until its message arrives."""
        arrivals = read_landing_stream(self.spark, self.tracked, "raw_mail")
        arrivals = arrivals.selectExpr(
            "mailbox", "uid", "1L", "0L", "0L", "bigint(seen)", "1L", "0L"
        )
        flag_events = to_flag_events(changes).selectExpr(
            *MESSAGE_KEY,
            "if(deleted, 0L, 2L)",
            "unix_micros(changed_at)",
            "change_id",
            "bigint(flag.seen is true)",
            "0L",
            "bigint(deleted)",
        )
        events = arrivals.toDF("mailbox", *_STATE_COLUMNS).union(flag_events)
        counts = (
            events.mapInPandas(_preaggregate_partition, events.schema)
            .withColumn("block", F.shiftright("uid", BLOCK_BITS))
            .groupBy(*self.table.key)
            .applyInPandasWithState(
                _update_block_counts,
                _COUNTS_SCHEMA,
                "facts binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return trigger.for_each_batch(counts, self.table.upsert, "update")

    def read(self) -> DataFrame:
        """Return each mailbox's unread, read and deleted counts as of the last completed batch."""
        return (
            self.table.read()
            .groupBy("mailbox")
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )


def _merge_message_states(states: np.ndarray, keys: int) -> np.ndarray:
    """Merge state rows into one per message, grouping by the first `keys` columns."""
    states = states[np.lexsort(states.T[::-1])]
    group_ends = np.flatnonzero(
        np.append((states[1:, :keys] != states[:-1, :keys]).any(axis=1), True)
    )
    max_flags = np.maximum.reduceat(states[:, -2:], np.append(0, group_ends[:-1] + 1))
    return np.column_stack([states[group_ends, :-2], max_flags])


def _preaggregate_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate events per message before the shuffle to reduce skew from hot keys."""
    for pdf in filter(len, frames):
        mailbox_codes, mailboxes = pd.factorize(pdf.mailbox)
        states = _merge_message_states(
            np.column_stack([mailbox_codes, pdf[_STATE_COLUMNS]]), keys=2
        )
        yield pd.DataFrame(states[:, 1:], columns=_STATE_COLUMNS).assign(
            mailbox=mailboxes[states[:, 0]]
        )


def _update_block_counts(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator:
    message_states = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, len(_STATE_COLUMNS))
    for pdf in filter(len, frames):
        message_states = _merge_message_states(
            np.concatenate([message_states, pdf[_STATE_COLUMNS]]), keys=1
        )
    state.update((message_states.astype("<i8").tobytes(),))
    seen, landed, deleted = message_states[:, -3:].T
    if landed.any():
        counts = np.bincount(
            np.where(deleted, 2, seen)[landed > 0], minlength=len(_COUNT_COLUMNS)
        )
        yield pd.DataFrame(
            [(*key, *counts)], columns=["mailbox", "block", *_COUNT_COLUMNS]
        )


class ReadLatency:
    """Track the first read within `deadline` of each message that arrived unread.

    A stream-stream outer join would require watermarks and so drop late rows. Both sides are stored
    in day-partitioned tables instead. A batch reads only the partitions within `deadline` of its
    own rows, and overwrites only those in which a result has changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, deadline: timedelta = timedelta(hours=24)
    ):
        by_arrival_day = partition_by_day("internal_ts")
        by_read_day = partition_by_day("read_at")
        self.arrivals = Dataset(
            spark, f"{path}/latency", _LATENCY_SCHEMA, MESSAGE_KEY, by_arrival_day
        )
        self.reads = Dataset(
            spark,
            f"{path}/reads",
            _READS_SCHEMA,
            [*MESSAGE_KEY, "read_at"],
            by_read_day,
        )
        self.deadline_days = math.ceil(deadline / timedelta(days=1))
        self.deadline_micros = deadline // timedelta(microseconds=1)

    def start(
        self, messages: DataFrame, changes: DataFrame, trigger: Trigger
    ) -> StreamingQuery:
        arrivals = messages.where(~messages.seen).select(*MESSAGE_KEY, "internal_ts")
        reads = changes.where(changes.flag_action == SEEN)
        reads = reads.select(*MESSAGE_KEY, changes.changed_at.alias("read_at"))
        events = arrivals.unionByName(reads, allowMissingColumns=True)
        return trigger.for_each_batch(events, self._handle)

    def read(self) -> DataFrame:
        """Return (mailbox, uid, internal_ts, read_at, wait_seconds, overdue) as of the last batch."""
        latency = F.expr(
            "(unix_micros(read_at) - unix_micros(internal_ts)) div 1000000"
        )
        return self.arrivals.read().withColumns(
            {"wait_seconds": latency, "overdue": latency.isNull()}
        )

    def _handle(self, batch_df: DataFrame) -> None:
        event_day = to_office_date(F.coalesce("internal_ts", "read_at"))
        range_days = self.deadline_days
        # Prune partitions: stored rows outside these days cannot match any row in the batch.
        candidate_days = F.sequence(
            event_day - range_days, event_day + range_days
        ).cast("array<string>")
        events = materialize_with_stats(
            batch_df.distinct(),
            F.array_join(F.flatten(F.collect_set(candidate_days)), " "),
        )
        if not events.count:
            return
        partitions = {f"day={day}" for day in events.figures[0].split()}
        stored_arrivals = self.arrivals.read(partitions).join(
            events.for_join(*MESSAGE_KEY), MESSAGE_KEY
        )
        batch_arrivals = events.rows.where("internal_ts is not null")
        affected_messages = materialize_with_stats(
            stored_arrivals.withColumn("stored", F.lit(True))
            .unionByName(batch_arrivals, allowMissingColumns=True)
            .groupBy(*MESSAGE_KEY, "internal_ts")
            .agg(F.min("read_at").alias("before"), F.count("stored").alias("stored"))
        )
        # Duplicates do not change the earliest read time, so appending a retried batch is safe.
        self.reads.append(events.rows.where("read_at is not null"))
        latency_micros = F.unix_micros("read_at") - F.unix_micros("internal_ts")
        reads = lookup_join(
            self.reads.read(partitions),
            affected_messages,
            MESSAGE_KEY,
            salt_by=["read_at"],
        )
        self.arrivals.upsert(
            reads.where(latency_micros.between(0, self.deadline_micros))
            .unionByName(affected_messages.rows, allowMissingColumns=True)
            .groupBy(*affected_messages.rows.columns)
            .agg(F.least(F.min("read_at"), "before").alias("read_at"))
            .where("stored = 0 or not read_at <=> before")
        )
