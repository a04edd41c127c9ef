"""Byte-level MIME parsing, for which Spark has no built-in functions.

Parts are addressed by byte offsets, so an attachment is skipped with a single search for the next
boundary, without being copied, split into lines or decoded. Malformed input never raises an error.
"""

from __future__ import annotations

import codecs
import re
from binascii import a2b_base64, a2b_qp
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

Headers = dict[bytes, bytes]

_HEADER_BLOCK = re.compile(
    rb"((?:(?:[!-9;-~]*+[ \t]*+:|[ \t]|From ).*+\n?)*+)(?:\r?\n)?"
)
_HEADER = re.compile(rb"\n([!-9;-~]++)[ \t]*+:(.*+)")
_COMMENT = re.compile(rb"\([^()]*+\)")
_PARAMETER = re.compile(
    rb';\s*+([^\s;=]++)\s*+=\s*+(?:"((?:[^"\\]++|\\.)*+)"|([^;]*+))'
)
_ESCAPE = re.compile(rb'\\([\\"])')
_SECTION = re.compile(rb"([^*]++)(?:\*(\d{1,6}))?(\*)?")
_ENCODED_WORD = re.compile(rb"=\?([^?*\s]++)(?:\*[^?\s]*+)?\?([bBqQ])\?([^?]*+)\?=")
_NOT_BASE64 = re.compile(rb"[^A-Za-z0-9+/]")

_TEXT_TYPES = ("text/plain", "text/html")
_ENCLOSING_TYPES = ("message/rfc822", "message/global")
# These are valid Python codec names, but not character sets.
_NON_CHARSET_CODECS = (
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
)


def read_headers(raw: bytes, start: int, end: int) -> tuple[Headers, int]:
    """Return each header's first value, unfolded and keyed by lowercase name, and the body offset."""
    block = _HEADER_BLOCK.match(raw, start, end)
    unfolded = (
        block[1].replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b"\t")
    )
    header_pairs = _HEADER.findall(b"\n" + unfolded)
    return {name.lower(): value for name, value in reversed(header_pairs)}, block.end()


def decode_words(value: bytes) -> str:
    """Decode and strip a header value. Bytes outside RFC 2047 encoded words are read as UTF-8."""
    chunks = []
    charset = None
    pending = []
    position = 0
    for word in _ENCODED_WORD.finditer(value):
        gap = value[position : word.start()]
        word_charset = word[1].decode("latin-1").lower()
        is_adjacent = position and not gap.strip()
        # Senders may split a multibyte character across words, so decode adjacent words together.
        if pending and not (is_adjacent and word_charset == charset):
            chunks.append(_decode(b"".join(pending), charset))
            pending = []
        if not is_adjacent:
            chunks.append(_decode(gap))
        pending.append(
            _decode_base64(word[3])
            if word[2] in b"bB"
            else a2b_qp(word[3], header=True)
        )
        charset, position = word_charset, word.end()
    return "".join(
        [*chunks, _decode(b"".join(pending), charset), _decode(value[position:])]
    ).strip()


def walk(
    raw: bytes, headers: Headers, body_start: int
) -> Iterator[tuple[tuple, str | None]]:
    """Yield ((type, disposition, filename, charset, text), transfer encoding) per node, depth-first."""
    stack = [(headers, body_start, len(raw), "text/plain")]
    while stack:
        headers, start, end, default_type = stack.pop()
        content_type, type_parameters = _parse_token_and_parameters(
            headers.get(b"content-type")
        )
        disposition, parameters = _parse_token_and_parameters(
            headers.get(b"content-disposition")
        )
        if not content_type or content_type.count("/") != 1:
            content_type = default_type if content_type is None else "text/plain"
        charset = _parse_token(type_parameters.pop(b"charset", b"")) or None
        boundary = type_parameters.pop(b"boundary", None)
        filename = _decode_parameter(parameters, b"filename") if parameters else None
        if filename is None and type_parameters:
            filename = _decode_parameter(type_parameters, b"name")

        text = transfer_encoding = None
        if content_type in _TEXT_TYPES:
            transfer_encoding = _parse_token(
                headers.get(b"content-transfer-encoding", b"")
            )
            text = _decode(
                _decode_transfer_encoding(raw[start:end], transfer_encoding), charset
            )
        elif content_type in _ENCLOSING_TYPES:
            stack.append((*read_headers(raw, start, end), end, "text/plain"))
        elif content_type.startswith("multipart/") and boundary is not None:
            default_child_type = (
                "message/rfc822" if content_type == "multipart/digest" else "text/plain"
            )
            spans = list(_parts(raw, start, end, boundary.rstrip()))
            stack += [
                (*read_headers(raw, *span), span[1], default_child_type)
                for span in reversed(spans)
            ]
        yield (content_type, disposition, filename, charset, text), transfer_encoding


def _parts(
    raw: bytes, start: int, end: int, boundary: bytes
) -> Iterator[tuple[int, int]]:
    """Yield each part's byte range. Without a closing boundary, the last part extends to `end`."""
    delimiter = b"\n--" + boundary
    part_start = None
    position = start - 1
    while (delimiter_start := raw.find(delimiter, position, end)) >= 0:
        position = raw.find(b"\n", delimiter_start + 1, end)
        position = end if position < 0 else position
        suffix = raw[delimiter_start + len(delimiter) : position].rstrip(b" \t\r")
        if suffix not in (b"", b"--"):
            continue
        if part_start is not None and part_start <= delimiter_start:
            yield part_start, max(
                part_start, delimiter_start - (raw[delimiter_start - 1] == 0x0D)
            )
        if suffix:
            return
        part_start = min(position + 1, end)
    if part_start is not None:
        yield part_start, end


def _parse_token(value: bytes) -> str:
    without_comments = _COMMENT.sub(b"", value) if b"(" in value else value
    return without_comments.decode("utf-8", "replace").strip().lower()


def _parse_token_and_parameters(value: bytes | None) -> tuple[str | None, Headers]:
    if value is None:
        return None, {}
    parameters = {
        key.lower(): (
            _ESCAPE.sub(rb"\1", quoted) if b"\\" in quoted else quoted or unquoted
        )
        for key, quoted, unquoted in reversed(_PARAMETER.findall(value))
    }
    return _parse_token(value.partition(b";")[0]), parameters


def _decode_parameter(parameters: Headers, name: bytes) -> str | None:
    """Decode a parameter, preferring its RFC 2231 form, which may span numbered sections."""
    sections = sorted(
        (
            int(section[2] or 0),
            bool(section[3]),
            value.rstrip() if section[3] else value,
        )
        for key, value in parameters.items()
        if key.startswith(name + b"*") and (section := _SECTION.fullmatch(key))
    )
    if not sections:
        return decode_words(parameters[name]) if name in parameters else None
    charset, chunks = b"", []
    for _, is_encoded, value in sections:
        if is_encoded and not chunks and value.count(b"'") >= 2:
            charset, _language, value = value.split(b"'", 2)
        chunks.append(unquote_to_bytes(value) if is_encoded else value)
    joined = b"".join(chunks)
    return (
        _decode(joined, _decode(charset)).strip() if charset else decode_words(joined)
    )


def _decode_transfer_encoding(data: bytes, transfer_encoding: str) -> bytes:
    if transfer_encoding == "base64":
        return _decode_base64(data)
    return a2b_qp(data) if transfer_encoding == "quoted-printable" else data


def _decode_base64(data: bytes) -> bytes:
    try:
        return a2b_base64(data + b"==")
    except ValueError:
        # Drop the single trailing character, which encodes less than a full byte.
        return a2b_base64(_NOT_BASE64.sub(b"", data)[:-1])


def _decode(data: bytes, charset: str | None = None) -> str:
    """Decode with `charset`, falling back to UTF-8 if it is missing, unknown or not a charset."""
    if charset and charset != "utf-8":
        try:
            if codecs.lookup(charset).name not in _NON_CHARSET_CODECS:
                text = data.decode(charset, "replace")
                text.encode()
                return text
        except (LookupError, ValueError):
            pass
    return data.decode("utf-8", "replace")
