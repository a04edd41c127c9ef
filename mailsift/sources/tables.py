"""The input tables and their declared schemas."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession

from mailsift.storage import filesystem

# A UID is unique only within its mailbox.
MESSAGE_KEY = ["mailbox", "uid"]

_METADATA_SCHEMA = "mailbox string, uid bigint, seen boolean, internal_ts timestamp"
_NODE_SCHEMA = "struct<content_type:string,disposition:string,filename:string,charset:string,text:string>"

SCHEMAS = {
    "raw_mail": f"{_METADATA_SCHEMA}, raw binary",
    "messages": f"""{_METADATA_SCHEMA}, sent_at timestamp_ntz, sender string, subject string,
        is_multipart boolean, nodes array<{_NODE_SCHEMA}>""",
    "mail_refetches": """refetch_id bigint, mailbox string, uid bigint, fetched_at timestamp,
        raw binary""",
    "flag_changes": """change_id bigint, mailbox string, uid bigint, changed_at timestamp,
        flag_action string""",
    "fetch_requests": """request_id bigint, mailbox string, requested_at timestamp,
        all_mail boolean, since string, last_days int, max_count int, dry_run boolean""",
    "review_labels": """label_id bigint, mailbox string, uid bigint, reviewer string,
        labeled_at timestamp, label string""",
    "filter_rules": "rule_id bigint, ruleset string, kind string, priority int, term string",
    "rule_files": "config_id bigint, mailbox string, saved_at timestamp, content string",
    "archive_files": "mailbox string, file_name string, modified_at timestamp, content string",
    "review_files": "mailbox string, file_name string, content string",
    "filter_log": "line_id bigint, mailbox string, log_line string",
    "placements": """placement_id bigint, candidate_mailbox string, candidate_uid bigint,
        offer_mailbox string, offer_uid bigint, closed_at timestamp, result string""",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Minimum split size for a scan task: Spark's default for spark.sql.files.openCostInBytes.
_MIN_SPLIT_BYTES = 4 << 20
_FILE_COUNT_THRESHOLD = 8


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with the given or declared schema.

    Set `spread` before expensive per-row work. It repartitions across all cores only if the table
    has few files and its scan would leave at least half the cores idle.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schema or SCHEMAS[name]).parquet(filesystem.literal(path))
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if spread and _estimate_scan_tasks(spark, path) <= cores / 2
        else df
    )


def _estimate_scan_tasks(spark: SparkSession, path: str) -> float:
    files = list(islice(filesystem.iter_files(spark, path), _FILE_COUNT_THRESHOLD + 1))
    if len(files) > _FILE_COUNT_THRESHOLD:
        return math.inf
    return sum(
        min(
            filesystem.count_parquet_row_groups(spark, file),
            math.ceil(size / _MIN_SPLIT_BYTES),
        )
        for file, size in files
        if size
    )


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate rows by message key.

    Partial aggregation drops duplicates before the shuffle. Call this after parsing and triage,
    so that Spark shuffles the small results instead of the full messages.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def select_distinct_messages(
    df: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per message with only the message key and the given columns."""
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    return deduplicate_messages(df.select(*MESSAGE_KEY, *cols, *aliased_cols))
