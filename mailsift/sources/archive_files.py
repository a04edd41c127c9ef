"""Parse archived text files from rows of (mailbox, file_name, modified_at, content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import parse_time
from mailsift.functions.records import ARCHIVE_DIVIDER, ARCHIVE_HEADERS
from mailsift.functions.text import extract
from mailsift.sources.tables import MESSAGE_KEY

_FILE_NAME = r"\A\d{8}_\d{6}_UID\d++\.txt\z"
_VALUES = (r"\d{1,18}", r"[^\n]*+", r"[^\n]*+", r"[^\n]*+", "True|False")
_HEADER = (
    r"\A"
    + "".join(rf"{name}: ({value})\n" for name, value in zip(ARCHIVE_HEADERS, _VALUES))
    + rf"{ARCHIVE_DIVIDER}\n"
)


def extract_uid_from_file_name(file_name: Column | str) -> Column:
    """Extract the UID from an archive file name, or return null if it has none."""
    return extract(file_name, r"_UID(\d{1,18})\.txt\z").cast("bigint")


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Parse each file into a `status` and message fields, keeping `content` only if 'invalid'.

    The last modified valid file for each message is 'current'; other valid files are 'superseded'.
    """
    uid, date, sender, subject, attachment_flag = (
        F.regexp_extract("content", _HEADER, i + 1) for i in range(5)
    )
    message_cols = {
        "uid": uid.try_cast("bigint"),
        "sent_at": parse_time(date),
        "sender": sender,
        "subject": subject,
        "has_attachments": attachment_flag == "True",
        "body": F.regexp_replace(F.get(F.split("content", "\n", 7), 6), r"\n\z", ""),
    }
    validated_df = files.withColumn(
        "valid", files.file_name.rlike(_FILE_NAME) & message_cols["sent_at"].isNotNull()
    )
    parsed_df = validated_df.withColumns(
        {
            name: F.when(validated_df.valid, value)
            for name, value in message_cols.items()
        }
    )

    # Join on the unique file key to avoid skew from messages with many duplicates.
    latest_files = (
        parsed_df.filter("valid")
        .groupBy(*MESSAGE_KEY)
        .agg(F.max(F.struct("modified_at", "file_name")).alias("newest"))
        .select("mailbox", "newest.file_name", F.lit("current").alias("status"))
    )
    status = F.coalesce(
        "status", F.when(F.col("valid"), "superseded").otherwise("invalid")
    )
    return parsed_df.join(
        latest_files.hint("merge"), ["mailbox", "file_name"], "left"
    ).select(
        "mailbox",
        "file_name",
        status.alias("status"),
        *message_cols,
        F.when(~F.col("valid"), F.col("content")).alias("content"),
    )
