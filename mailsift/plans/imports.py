"""Import legacy archives, review lists, decision logs and rule files into typed tables.

Each import is a full refresh: it takes the complete set of files and overwrites its tables.
Unparseable input goes to a quarantine table next to the output and does not fail the import.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.sources.archive_files import parse_archive_files
from mailsift.sources.filter_log import parse_log_lines
from mailsift.sources.review_files import latest_per_message, review_records
from mailsift.sources.rule_files import parse_rule_files, explode_rule_entries
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.dataset import Dataset, partition_by_columns
from mailsift.storage.scratch import materialize

log = logging.getLogger(__name__)


def import_archive_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each message's current file to `archive`, partitioned by day.

    Returns the parse result for every file.
    """
    parsed = materialize(parse_archive_files(files))
    current = parsed.filter("status = 'current'").drop("status", "content")
    _write_table(
        _with_day(current, "sent_at"), f"{output_dir}/archive", MESSAGE_KEY, ["day"]
    )
    invalid = parsed.filter("status = 'invalid'").select(
        "mailbox", "file_name", "content"
    )
    _write_table(invalid, f"{output_dir}/archive_quarantine", ["mailbox", "file_name"])
    return parsed.drop("content")


def import_review_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each message's latest record to `review`, partitioned by day, and return the table."""
    records = materialize(review_records(files))
    invalid = records.filter("not valid and not is_header")
    key_cols = ["mailbox", "file_name", "position"]
    _write_table(
        invalid.select(*key_cols, "record"), f"{output_dir}/review_quarantine", key_cols
    )
    latest = _with_day(latest_per_message(records), "sent_at")
    return (
        _write_table(latest, f"{output_dir}/review", MESSAGE_KEY, ["day"])
        .read()
        .drop("day")
    )


def import_filter_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the logged decisions to `audit`, partitioned by day.

    Returns the parse result for every line.
    """
    parsed = materialize(parse_log_lines(lines.dropDuplicates(["line_id"])))
    decisions = parsed.filter("outcome is not null").drop("log_line")
    _write_table(
        _with_day(decisions, "logged_at"), f"{output_dir}/audit", ["line_id"], ["day"]
    )
    unparsed = parsed.filter("outcome is null").select(*lines.columns)
    _write_table(unparsed, f"{output_dir}/audit_quarantine", ["line_id"])
    return parsed


def validate_rule_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse rule files and report the invalid ones, with the reason, in `invalid_rule_files`."""
    parsed = materialize(parse_rule_files(files))
    invalid = parsed.filter("not valid").select(
        "config_id", "mailbox", "saved_at", "problem"
    )
    report = _write_table(invalid, f"{output_dir}/invalid_rule_files", ["config_id"])
    if count := invalid.count():
        log.warning("%d rule files are invalid and ignored; see %s", count, report.path)
    return parsed


def import_rule_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the entries of valid files to `rules` and return the parse result for every file."""
    parsed = validate_rule_files(files, output_dir)
    _write_table(
        explode_rule_entries(parsed),
        f"{output_dir}/rules",
        ["config_id", "kind", "priority"],
    )
    return parsed


def _with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("day", F.col(timestamp_col).cast("date"))


def _write_table(
    df: DataFrame, path: str, key_cols: list[str], partition_by: list[str] | None = None
) -> Dataset:
    table = Dataset(
        df.sparkSession,
        path,
        df.schema,
        key_cols,
        partition_by_columns(*partition_by or ()),
    )
    table.replace(df)
    return table
