"""Read and write directory trees of mail files laid out as <mailbox>/<uid>.eml."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.folders import decode_name, mailbox_folder
from mailsift.functions.text import extract
from mailsift.sources.tables import deduplicate_messages
from mailsift.storage.files import file_status, list_tree, read_files, write_files


def read_eml_tree(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return raw mail rows and the (folder, name, size_bytes) of files not named <uid>.eml.

    Files have no IMAP metadata, so messages are marked unread and the file modification time is
    used as the arrival time.
    """
    uid = extract("name", r"\A(-?\d++)\.eml\z").try_cast("bigint")
    files, file_count = list_tree(spark, root)
    files = files.withColumns({"mailbox": decode_name(files.folder), "uid": uid})
    raw_mail = read_files(
        deduplicate_messages(files.filter("uid is not null")), root, file_count
    ).selectExpr(
        "mailbox",
        "uid",
        "false as seen",
        "modified_at as internal_ts",
        "content as raw",
    )
    skipped_files = file_status(files.filter("uid is null"), root, file_count)
    return raw_mail, skipped_files.select("folder", "name", "size_bytes")


def write_eml_tree(raw_mail: DataFrame, root: str) -> int:
    """Write each non-empty message as an .eml file and return the number of files written."""
    path = F.format_string("%s/%s.eml", mailbox_folder("mailbox"), "uid")
    fetched_df = deduplicate_messages(raw_mail.filter(F.length("raw") > 0))
    return write_files(
        fetched_df.select(path.alias("path"), fetched_df.raw.alias("content")), root
    )
