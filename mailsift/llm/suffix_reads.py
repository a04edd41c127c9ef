"""Read the bytes around suffixes and select the candidates for further extension.

A suffix is a row (doc_id, start, left, prefix, depth). Suffixes whose first `depth` bytes match
share a `prefix`, stored as a SHA-256 digest. `left` is the byte preceding the suffix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.llm.frames import join_lookup

POSITION_COLUMNS = ["doc_id", "start"]
REPEAT_COLUMNS = ["first_doc_id", "first_start", "length", "occurrences"]
# Sentinel for positions outside a text. Treated as distinct from every byte and from itself.
OUT_OF_BOUNDS = -1


def read_texts(
    texts: DataFrame, rows: DataFrame, read_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `read_fn(text_bytes, row)` to each row and return doc_id with the struct's fields.

    Rows are grouped by document before the join so that each text is transferred only once.
    """
    doc_rows = F.collect_list(F.struct(*rows.drop("doc_id").columns)).alias("own")
    data = F.col("text").cast("binary")
    results = let(data, lambda data: F.transform("own", lambda row: read_fn(data, row)))
    return (
        join_lookup(texts, rows.groupBy("doc_id").agg(doc_rows), ["doc_id"])
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.inline(results))
    )


def byte_at(data: Column, offset: Column) -> Column:
    """Return the byte at a zero-based offset as an integer, or `OUT_OF_BOUNDS`."""
    byte = F.conv(F.hex(F.substring(data, offset.cast("int") + 1, 1)), 16, 10).cast(
        "int"
    )
    return F.when((offset >= 0) & (offset < F.length(data)), byte).otherwise(
        OUT_OF_BOUNDS
    )


def has_distinct_bytes(count: Column, min_byte: Column, max_byte: Column) -> Column:
    """Return whether a group has at least two distinct bytes, given its count, min and max."""
    return (count > 1) & ((min_byte < max_byte) | (min_byte == OUT_OF_BOUNDS))


def filter_left_diverse(suffixes: DataFrame) -> DataFrame:
    """Keep suffixes whose prefix occurs with at least two distinct preceding bytes.

    Only these suffixes can start a maximal repeat.
    """
    is_left_diverse = has_distinct_bytes(
        F.count("*"), F.min("left"), F.max("left")
    ).alias("diverse")
    prefixes = (
        suffixes.groupBy("prefix")
        .agg(is_left_diverse)
        .filter("diverse")
        .select("prefix")
    )
    return join_lookup(suffixes, prefixes, ["prefix"])
