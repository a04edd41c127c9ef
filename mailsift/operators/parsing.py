"""Parse raw mail bytes into decoded headers and MIME nodes in one pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailsift.functions.binding import built_once, let
from mailsift.functions.clock import to_office_time, truncate_to_seconds
from mailsift.functions.headers import parse_date_header
from mailsift.functions.text import REPLACEMENT_CHARACTER, null_to_empty
from mailsift.operators.batches import iter_with_memory_release
from mailsift.sources import mime
from mailsift.sources.tables import MESSAGE_KEY

FETCH_FAILED = "fetch_failed"
# Limit the bytes parsed at once, since mail takes several times its raw size as Python objects.
PARSE_BATCH_BYTES = 1 << 20

_NODE_FIELDS = ("content_type", "disposition", "filename", "charset", "text")
_VERBATIM_HEADERS = {
    "date_header": b"date",
    "message_id": b"message-id",
    "in_reply_to": b"in-reply-to",
    "references": b"references",
}
_HEADER_FIELDS = [
    (name, pa.string()) for name in ("sender", "subject", *_VERBATIM_HEADERS)
]
_BODY_FIELDS = [
    ("nodes", pa.list_(pa.struct([(name, pa.string()) for name in _NODE_FIELDS]))),
    ("transfer_encodings", pa.list_(pa.string())),
]


def _parse_message(raw: bytes, headers_only: bool) -> tuple:
    headers, body_start = mime.read_headers(raw, 0, len(raw))
    values = (
        mime.decode_words(headers.get(b"from", b"")),
        mime.decode_words(headers.get(b"subject", b"")),
        *[
            headers.get(name, b"").decode("latin-1")
            for name in _VERBATIM_HEADERS.values()
        ],
    )
    return (
        values
        if headers_only
        else (*values, *zip(*mime.walk(raw, headers, body_start)))
    )


def _slice_by_bytes(raws: pa.Array) -> Iterator[pa.Array]:
    """Split into slices smaller than `PARSE_BATCH_BYTES`, not counting each one's first message."""
    slice_ids = (
        np.cumsum(pc.binary_length(raws).fill_null(0), dtype=np.int64)
        // PARSE_BATCH_BYTES
    )
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(raws.slice, starts, counts)


def _before_first_blank_line(raw: Column) -> Column:
    # Casting between binary and string preserves every byte.
    head = F.substring_index(raw.cast("string"), "\n\r\n", 1)
    return F.substring_index(head, "\n\n", 1).cast("binary")


def parse_mail(raw_mail: DataFrame, headers_only: bool = False) -> DataFrame:
    """Replace `raw` with its parsed fields, keeping every row and all other columns.

    Adds `fetched`, `sender`, `subject`, `sent_at`, `date_source` ('zoned', 'unzoned', or
    'arrival' if the Date header is unusable) and the threading headers `message_id`,
    `in_reply_to` and `references`. Unless `headers_only`, also adds `is_multipart`, `nodes` and the
    text nodes' `transfer_encodings`. For a failed fetch, all of these except `fetched` are null.
    """
    result_type = pa.struct(
        _HEADER_FIELDS if headers_only else _HEADER_FIELDS + _BODY_FIELDS
    )

    def parse_slice(raws: pa.Array) -> pa.Array:
        # Duplicates within a slice are parsed once, and failed fetches stay null.
        encoded = raws.dictionary_encode()
        parsed_distinct = [
            _parse_message(raw.as_py(), headers_only) for raw in encoded.dictionary
        ]
        return pa.array(parsed_distinct, result_type).take(encoded.indices)

    @F.arrow_udf(from_arrow_type(result_type))
    def parse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            parse_slice,
            chain.from_iterable(
                map(_slice_by_bytes, iter_with_memory_release(batches))
            ),
        )

    raw = _before_first_blank_line(raw_mail.raw) if headers_only else raw_mail.raw
    other_columns = [name for name in raw_mail.columns if name != "raw"]
    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter on the result.
    parsed = raw_mail.select(
        *other_columns, parse_udf.asNondeterministic()(raw).alias("mail")
    )
    parsed = parsed.select(
        *other_columns, F.isnotnull("mail").alias("fetched"), "mail.*"
    )
    parsed = (
        parsed.withColumn("date", _resolve_sent_date())
        .select("*", "date.*")
        .drop("date", "date_header")
    )
    return (
        parsed
        if headers_only
        else parsed.withColumn("is_multipart", F.array_size("nodes") > 1)
    )


@built_once
def _resolve_sent_date() -> Column:
    def with_arrival_fallback(date: Column) -> Column:
        header_source = F.when(date.zoned, "zoned").otherwise("unzoned")
        source = F.when(date.sent_at.isNull(), "arrival").otherwise(header_source)
        sent_at = F.coalesce(
            date.sent_at, truncate_to_seconds(to_office_time("internal_ts"))
        )
        return F.struct(sent_at.alias("sent_at"), source.alias("date_source"))

    return F.when(
        F.col("fetched"),
        let(parse_date_header(F.col("date_header")), with_arrival_fallback),
    )


def explode_nodes(messages: DataFrame, content_type: str | None = None) -> DataFrame:
    """Return one row per MIME node with its position `idx`, optionally filtered by content type."""
    nodes = messages.select(*MESSAGE_KEY, F.posexplode("nodes").alias("idx", "node"))
    nodes = nodes.select(*MESSAGE_KEY, "idx", "node.*")
    return (
        nodes.where(F.lower("content_type") == content_type) if content_type else nodes
    )


def parse_with_problems(raw_mail: DataFrame) -> DataFrame:
    """Parse the mail and add a `problems` array listing each message's failures and fallbacks."""
    parsed = parse_mail(raw_mail.withColumn("is_empty", F.length("raw") == 0))
    texts = F.col("nodes.text")
    checks = {
        "no_date": parsed.date_source == "arrival",
        "no_sender": parsed.sender == "",
        "no_subject": parsed.subject == "",
        "no_text": F.forall(texts, lambda text: text.isNull()),
        "bad_bytes": F.exists(
            texts, lambda text: null_to_empty(text).contains(REPLACEMENT_CHARACTER)
        ),
    }
    detected = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    problems = (
        F.when(~parsed.fetched, F.array(F.lit(FETCH_FAILED)))
        .when(parsed.is_empty, F.array(F.lit("empty")))
        .otherwise(detected)
    )
    return parsed.withColumn("problems", problems).drop("is_empty")
