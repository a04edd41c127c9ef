"""Reconciliation of mailboxes against the archive and review list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.tagging import tagged_union
from mailsift.sources.archive_files import extract_uid_from_file_name
from mailsift.sources.review_files import review_records
from mailsift.sources.tables import MESSAGE_KEY


def reconcile(
    mail: DataFrame, archive_files: DataFrame, review_files: DataFrame
) -> DataFrame:
    """Count messages per mailbox by presence on the server, in the archive and in the review list.

    Messages only on the server were never processed, those in both outputs were processed twice,
    and those missing from the server have been deleted from it.
    """
    archived = archive_files.withColumn("uid", extract_uid_from_file_name("file_name"))
    sources = {
        "on_server": mail,
        "in_archive": archived.filter("uid is not null"),
        "in_review": review_records(review_files).filter("valid"),
    }
    return (
        tagged_union(sources, MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(*(F.bool_or(F.col("tag") == source).alias(source) for source in sources))
        .groupBy("mailbox", *sources)
        .agg(
            F.count("*").alias("messages"),
            F.min("uid").alias("lowest_uid"),
            F.max("uid").alias("highest_uid"),
        )
    )
