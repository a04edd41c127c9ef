"""Ingest raw mail from IMAP servers and .eml directories, and parse it into message tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.parsing import FETCH_FAILED, parse_mail, parse_with_problems
from mailsift.sources.eml import read_eml_tree
from mailsift.sources.imap import (
    ImapAccount,
    fetch_messages,
    list_messages,
    fetch_mailbox_status,
)
from mailsift.sources.tables import (
    MESSAGE_KEY,
    SCHEMAS,
    deduplicate_messages,
    select_distinct_messages,
)
from mailsift.storage.dataset import Dataset, partition_by_columns, partition_by_day
from mailsift.storage.scratch import materialize

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "mailbox string, uid bigint, internal_ts timestamp, problem string"
_STRAY_FILES_SCHEMA = "folder string, name string, size_bytes bigint"


def raw_mail_table(spark: SparkSession, path: str) -> Dataset:
    """Return the raw mail landing table, partitioned by arrival day."""
    return Dataset(
        spark, path, SCHEMAS["raw_mail"], MESSAGE_KEY, partition_by_day("internal_ts")
    )


def land_eml_tree(spark: SparkSession, source_dir: str, output_dir: str) -> Dataset:
    """Ingest new .eml messages into `raw_mail` and list unrecognized files in `stray_files`."""
    messages, unrecognized_files = read_eml_tree(spark, source_dir)
    raw_mail = raw_mail_table(spark, f"{output_dir}/raw_mail")
    raw_mail.insert_new(messages)
    key_cols = ["folder", "name"]
    report = Dataset(
        spark,
        f"{output_dir}/stray_files",
        _STRAY_FILES_SCHEMA,
        key_cols,
        partition_by_columns(),
    )
    report.replace(unrecognized_files)
    if count := report.read().count():
        log.warning("%d files are not named by a uid; see %s", count, report.path)
    return raw_mail


def land_mailboxes(
    spark: SparkSession, account: ImapAccount, mailboxes: Sequence[str], output_dir: str
) -> Dataset:
    """Ingest new mail from an IMAP server into `raw_mail` and retry failed fetches."""
    raw_mail = raw_mail_table(spark, f"{output_dir}/raw_mail")
    # Server responses change over time, so materialize them to keep task retries from re-querying.
    status = materialize(fetch_mailbox_status(spark, account, mailboxes))
    listing = materialize(list_messages(status, account))
    to_retry = listing.join(
        raw_mail.read().filter("raw is null"), MESSAGE_KEY, "left_semi"
    )
    if not to_retry.isEmpty():
        raw_mail.upsert(fetch_messages(to_retry, account).filter("raw is not null"))
    raw_mail.append(
        fetch_messages(listing.join(raw_mail.read(), MESSAGE_KEY, "left_anti"), account)
    )
    return raw_mail


def store_parsed(raw_mail: DataFrame, output_dir: str) -> Dataset:
    """Parse fetched mail into the `messages` table and add failed fetches to `quarantine`."""
    schema = SCHEMAS["messages"]
    messages = Dataset(
        raw_mail.sparkSession, f"{output_dir}/messages", schema, MESSAGE_KEY
    )
    parsed = parse_mail(raw_mail.filter("raw is not null")).select(
        *messages.schema.names
    )
    messages.insert_new(deduplicate_messages(parsed))
    _quarantine_failed_fetches(raw_mail, messages, output_dir)
    return messages


def validate_mail(raw_mail: DataFrame, output_dir: str) -> DataFrame:
    """Split mail into the `readable` and `quarantine` tables and report data quality problems.

    Returns (mailbox, uid, problem, quarantined). Mail parsed with a fallback counts as readable.
    """
    schema = f"{SCHEMAS['messages']}, problems array<string>"
    readable = Dataset(
        raw_mail.sparkSession, f"{output_dir}/readable", schema, MESSAGE_KEY
    )
    parsed = parse_with_problems(raw_mail.filter("raw is not null")).select(
        *readable.schema.names
    )
    readable.insert_new(deduplicate_messages(parsed))
    quarantine = _quarantine_failed_fetches(raw_mail, readable, output_dir)
    problems = readable.read().select(
        *MESSAGE_KEY, F.explode("problems").alias("problem")
    )
    return problems.withColumn("quarantined", F.lit(False)).union(
        quarantine.read().select(*MESSAGE_KEY, "problem", F.lit(True))
    )


def _quarantine_failed_fetches(
    raw_mail: DataFrame, fetched: Dataset, output_dir: str
) -> Dataset:
    """Quarantine messages missing from `fetched`. The anti join avoids rereading the raw bytes."""
    table = Dataset(
        raw_mail.sparkSession,
        f"{output_dir}/quarantine",
        _QUARANTINE_SCHEMA,
        MESSAGE_KEY,
    )
    failed = select_distinct_messages(raw_mail, "internal_ts").join(
        fetched.read(), MESSAGE_KEY, "left_anti"
    )
    table.insert_new(failed.withColumn("problem", F.lit(FETCH_FAILED)))
    return table
