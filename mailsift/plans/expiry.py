"""Delete mail that is past its retention period from all outputs of a store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import start_of_day
from mailsift.functions.records import review_file_name
from mailsift.operators.skew import materialize_with_stats
from mailsift.plans.corrections import Corrections
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.mail_store import QUARANTINE, MailStore
from mailsift.storage.scratch import materialize, releasing_scratch

AUDIT = "audit"


def expire(store: MailStore, as_of: date, retention_days: int) -> None:
    """Delete all records of mail that arrived more than `retention_days` days before `as_of`.

    Only partitions and CSV files that contain expired records are rewritten. Afterwards the store
    rejects mail older than the cutoff, even if a later call uses a longer retention period.

    The mail table is updated last because it identifies which other records to delete. An
    interrupted run can therefore be resumed by repeating the same call.
    """
    if retention_days < 0:
        raise ValueError(f"the retention period must not be negative: {retention_days}")
    store.publish()
    cutoff_date = store.retain_from(as_of - timedelta(retention_days))
    is_expired = F.col("arrival_day") < cutoff_date
    # Intermediate results also contain the deleted records, so they must be cleaned up.
    with releasing_scratch(store.spark):
        triaged = store.mail.read().filter(is_expired & (F.col("store") != QUARANTINE))
        # Archived mail may still have a CSV record from a rejection that was later reversed.
        file_name = review_file_name(F.col("sent_at")).alias("file_name")
        expired = materialize_with_stats(triaged.select(*MESSAGE_KEY, file_name))
        if expired.count:
            store.review_folder.remove(expired.rows)
            audit = store.audit
            keys = expired.for_join(*MESSAGE_KEY)
            if partitions := audit.partitions_of(
                audit.read().join(keys, MESSAGE_KEY, "left_semi")
            ):
                audit.rewrite(
                    partitions,
                    audit.read(partitions).join(keys, MESSAGE_KEY, "left_anti"),
                )
        Corrections(store).table.delete(
            F.col("internal_ts") < start_of_day(cutoff_date)
        )
        store.mail.delete(is_expired)


def snapshot_store_stats(store: MailStore) -> DataFrame:
    """Return the current (mailbox, store, records, oldest), where `oldest` is an arrival time.

    The result is materialized, so later changes to the store do not affect it.
    """
    audit_records = store.audit.read().select(*MESSAGE_KEY, F.lit(AUDIT).alias("store"))
    records = store.outputs().select(*MESSAGE_KEY, "store").union(audit_records)
    arrivals = store.mail.read().select(*MESSAGE_KEY, "internal_ts").hint("merge")
    return materialize(
        records.join(arrivals, MESSAGE_KEY, "left")
        .groupBy("mailbox", "store")
        .agg(F.count("*").alias("records"), F.min("internal_ts").alias("oldest"))
    )


def expiry_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `snapshot_store_stats` results.

    Returns (mailbox, store, stored, expired, kept, oldest_kept).
    """
    before_stats = before.selectExpr("mailbox", "store", "records as stored")
    after_stats = after.selectExpr(
        "mailbox", "store", "records as kept", "oldest as oldest_kept"
    )
    joined = before_stats.join(after_stats, ["mailbox", "store"], "left").fillna(
        {"kept": 0}
    )
    return joined.selectExpr(
        *before_stats.columns, "stored - kept as expired", "kept", "oldest_kept"
    )
