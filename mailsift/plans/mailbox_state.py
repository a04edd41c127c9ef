"""Sync a state table of ingested messages with the server's read, unread and delete changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.flags import to_flag_events, net_changes
from mailsift.operators.skew import lookup_join, materialize_with_stats
from mailsift.sources.tables import MESSAGE_KEY, SCHEMAS, select_distinct_messages
from mailsift.storage.dataset import Dataset, partition_by_day

UNREAD = "unread"
READ = "read"
DELETED = "deleted"

_STATE_SCHEMA = """mailbox string, uid bigint, internal_ts timestamp, status string,
    changed_at timestamp, change_id bigint"""


def _status_from_seen_flag(seen_col: str) -> Column:
    return F.when(F.col(seen_col), READ).when(~F.col(seen_col), UNREAD)


class MailboxState:
    """Tracks each message's status and the change that set it, so stale changes are ignored.

    A deleted message is kept as a tombstone, which prevents later changes from restoring it.
    """

    def __init__(self, spark: SparkSession, path: str):
        partitioning = partition_by_day("internal_ts")
        self.table = Dataset(
            spark, f"{path}/state", _STATE_SCHEMA, MESSAGE_KEY, partitioning
        )
        self.unknown = Dataset(
            spark, f"{path}/unknown", SCHEMAS["flag_changes"], ["change_id"]
        )

    def land(self, mail: DataFrame) -> None:
        """Insert new messages and apply any changes buffered for them."""
        null_change_cols = dict.fromkeys(("changed_at", "change_id"), F.lit(None))
        incoming = select_distinct_messages(mail, "internal_ts", "seen")
        self.table.insert_new(
            incoming.withColumns(
                {"status": _status_from_seen_flag("seen"), **null_change_cols}
            )
        )
        if self.unknown.exists():
            self.merge(self.unknown.read())

    def merge(self, flag_changes: DataFrame) -> None:
        """Apply flag changes to known messages, rewriting only partitions with modified rows."""
        updates = materialize_with_stats(net_changes(flag_changes)).for_join()
        current_flag = F.struct(
            "changed_at", "change_id", (F.col("status") == READ).alias("seen")
        )
        current_flag = F.when(F.isnotnull("changed_at"), current_flag)
        status = F.coalesce(
            F.when(F.col("deleted"), DELETED), _status_from_seen_flag("flag.seen")
        )
        self.table.upsert(
            self.table.read()
            .filter(F.col("status") != DELETED)
            .join(updates, MESSAGE_KEY)
            .withColumn("flag", F.greatest("flag", current_flag))
            .filter(F.col("deleted") | ~F.col("flag").eqNullSafe(current_flag))
            .select(
                *MESSAGE_KEY,
                "internal_ts",
                "flag.changed_at",
                "flag.change_id",
                status.alias("status"),
            )
        )

    def set_aside_unknown(self, flag_changes: DataFrame) -> None:
        """Buffer changes for messages that have not been ingested, in case they arrive later."""
        unmatched_keys = select_distinct_messages(flag_changes).join(
            self.table.read(), MESSAGE_KEY, "left_anti"
        )
        events = to_flag_events(flag_changes).dropDuplicates(["change_id"])
        self.unknown.insert_new(
            lookup_join(events, unmatched_keys, MESSAGE_KEY, salt_by=["change_id"])
        )

    def messages(self) -> DataFrame:
        """Return (mailbox, uid, seen, internal_ts, changed_at) for all non-deleted messages."""
        active = self.table.read().filter(F.col("status") != DELETED)
        seen = (active.status == READ).alias("seen")
        return active.select(*MESSAGE_KEY, seen, "internal_ts", "changed_at")


def sync_flags(mail: DataFrame, flag_changes: DataFrame, state: MailboxState) -> None:
    """Update the mailbox state with ingested mail and its flag changes."""
    state.land(mail)
    state.set_aside_unknown(flag_changes)
    state.merge(flag_changes)
