"""Column expressions for inspecting attachments in a message's array of MIME nodes.

These expressions access individual node fields, so a Parquet scan can prune the text field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import lower_case, null_to_empty

# Images are exempt from the blocklist, so logos and screenshots never cause a rejection.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "bmp", "webp")


def file_extension(filename: Column) -> Column:
    """Return the lowercase text after the last dot, '' if there is no dot, or null for null."""
    return lower_case(F.regexp_extract(filename, r"\.([^.]*+)\z", 1))


def has_attachments(nodes: Column) -> Column:
    """Return whether any node is marked as an attachment, including images and unnamed nodes."""
    any_attachment = F.exists(
        nodes.disposition, lambda disposition: F.lower(disposition) == "attachment"
    )
    return F.coalesce(any_attachment, F.lit(False))


def named_files(nodes: Column) -> Column:
    """Return (filename, extension, is_image) for each named node, inline or not, in order."""
    files = F.zip_with(
        nodes.filename,
        nodes.content_type,
        lambda filename, content_type: F.struct(
            filename.alias("filename"),
            file_extension(filename).alias("extension"),
            F.lower(null_to_empty(content_type)).startswith("image/").alias("is_image"),
        ),
    )
    return F.filter(files, lambda file: file.filename != "")


def blockable_files(nodes: Column) -> Column:
    """Return the `named_files` that are subject to the blocklist: all except images."""
    return F.filter(
        named_files(nodes),
        lambda file: ~file.is_image & ~file.extension.isin(*IMAGE_EXTENSIONS),
    )


def first_blocked_file(files: Column, blocked_extensions: Column) -> Column:
    """Return the name of the first `blockable_files` entry with a blocked extension, or null."""
    blocked_files = F.filter(
        files, lambda file: F.array_contains(blocked_extensions, file.extension)
    )
    return F.get(blocked_files, 0).filename
