"""Queries for text normalization, HTML conversion, noise removal and archive file rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import noise
from mailsift.functions.bodies import (
    HTML,
    PLAIN,
    body_source,
    matching_body,
    readable_body,
    texts_of_type,
)
from mailsift.functions.markup import blank_out_tags, flat_text, layout_text
from mailsift.functions.noise import denoise
from mailsift.functions.records import archive_content, archive_file_name
from mailsift.functions.text import normalize
from mailsift.operators.parsing import explode_nodes
from mailsift.queries.inputs import load_parsed_mail
from mailsift.rules import FLAG_NAMES
from mailsift.sources.tables import MESSAGE_KEY, read_table


def _select_per_message(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    messages = load_parsed_mail(spark, data_dir)
    return messages.withColumns(columns).select(*MESSAGE_KEY, *columns)


def _select_per_node(
    spark: SparkSession, data_dir: str, content_type: str, **columns: Column
) -> DataFrame:
    nodes = explode_nodes(load_parsed_mail(spark, data_dir), content_type)
    return nodes.withColumns(columns).select(*MESSAGE_KEY, "idx", *columns)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message's subject and plain text for keyword matching."""
    plain_text = F.array_join(texts_of_type(F.col("nodes"), PLAIN), "\n")
    return _select_per_message(
        spark,
        data_dir,
        subject_norm=normalize("subject"),
        text_norm=normalize(plain_text),
    )


def text_normalize_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each subject with all eight combinations of the optional normalization steps."""
    df = read_table(spark, data_dir, "messages").select(*MESSAGE_KEY, "subject")
    for name in FLAG_NAMES:
        df = df.withColumn(name, F.explode(F.lit([False, True])))
    normalized = normalize("subject", **{name: df[name] for name in FLAG_NAMES})
    return df.withColumn("subject_norm", normalized).drop("subject")


def body_for_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body used for keyword matching: plain text if present, else flattened HTML."""
    return _select_per_message(
        spark, data_dir, source=body_source(), body=matching_body()
    )


def body_for_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable body: trimmed plain text if present, else HTML text with line breaks."""
    return _select_per_message(
        spark, data_dir, source=body_source(), body=readable_body()
    )


def archive_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the archive file name and content for each message."""
    return _select_per_message(
        spark, data_dir, file_name=archive_file_name(), content=archive_content()
    )


def html_flat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each HTML node to a single line of visible text."""
    return _select_per_node(spark, data_dir, HTML, flat_text=flat_text("text"))


def html_layout_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each HTML node to text, preserving line and paragraph breaks."""
    return _select_per_node(spark, data_dir, HTML, layout_text=layout_text("text"))


def reduce_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip signatures, footers, quoted replies and extra blank lines from plain-text nodes."""
    return _select_per_node(spark, data_dir, PLAIN, cleaned=denoise("text"))


def noise_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate plain-text nodes at the signature and, in a second column, also at a `=` divider."""
    columns = {
        "without_signature": denoise("text", [noise.SIGNATURE]),
        "without_ruler": denoise("text", [noise.SIGNATURE, noise.RULER]),
    }
    return _select_per_node(spark, data_dir, PLAIN, **columns)


def noise_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each disclaimer and unsubscribe rule separately to each plain-text node."""
    columns = {f"no_{rule.name}": denoise("text", [rule]) for rule in noise.FOOTERS}
    return _select_per_node(spark, data_dir, PLAIN, **columns)


def noise_quoted_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and strip the quoted lines in each plain-text node.

    The `own_text` column also has the trailing reply header removed.
    """
    columns = {
        "quoted_lines": noise.count_quoted_lines("text"),
        "unquoted": denoise("text", [noise.QUOTED_LINES]),
        "own_text": denoise("text", [noise.QUOTED_LINES, noise.REPLY_HEADER]),
    }
    return _select_per_node(spark, data_dir, PLAIN, **columns)


def noise_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated blank lines in plain-text nodes, with and without newline normalization."""
    columns = {
        "squeezed": denoise("text", [noise.BLANK_LINES]),
        "squeezed_unix": denoise(noise.normalize_newlines("text"), [noise.BLANK_LINES]),
    }
    return _select_per_node(spark, data_dir, PLAIN, **columns)


def page_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract searchable, readable and tag-stripped web page text using the mail converters."""
    return read_table(spark, data_dir, "pages", spread=True).select(
        "page_id",
        "url",
        normalize(flat_text("html")).alias("search_text"),
        denoise(layout_text("html")).alias("readable_text"),
        blank_out_tags("html").alias("tags_only_text"),
    )
