"""Parse and classify individual email messages."""

import email
import email.policy
import email.utils
import re
from collections import namedtuple
from datetime import timedelta, timezone
from types import SimpleNamespace

from tests.model.text import clean, flatten, lay_out, normalize

OFFICE_TZ = timezone(timedelta(hours=9))
# Default blocklists, and image formats that are never blocked.
EXTENSIONS = "xlsx xls xlsm xlsb ods csv tsv numbers pdf doc docx zip rar 7z".split()
KEYWORDS = ["人材情報", "職務経歴書", "候補者"]
IMAGE_EXTENSIONS = "jpg jpeg png gif bmp webp".split()

Node = namedtuple("Node", "content_type disposition filename charset text")


def to_office_time(timestamp):
    return timestamp.astimezone(OFFICE_TZ).replace(tzinfo=None)


def format_timestamp(timestamp):
    return timestamp.isoformat(" ", "seconds")


def _first_header(message, name):
    value = next(
        (value for key, value in message.raw_items() if key.lower() == name), ""
    )
    return "".join(re.split(r"\r?\n", value))


def _decode(data, charset):
    try:
        return data.decode(charset or "utf-8", "replace")
    except LookupError:
        return _decode(data, None)


def _header_text(message, name):
    return str(
        email.policy.default.header_factory("subject", _first_header(message, name))
    ).strip()


def _date(message, received_at):
    try:
        header_date = email.utils.parsedate_to_datetime(
            re.sub(r"\(.*?\)", " ", _first_header(message, "date"))
        )
    except ValueError:
        return to_office_time(received_at).replace(microsecond=0), "arrival"
    return (
        (to_office_time(header_date), "zoned")
        if header_date.tzinfo
        else (header_date, "unzoned")
    )


def parse(row):
    """Return the raw mail row with parsed fields added, set to None if the fetch failed."""
    if row.raw is None:
        return SimpleNamespace(**vars(row), sent_at=None, sender=None, subject=None)
    message = email.message_from_bytes(row.raw, policy=email.policy.default)
    nodes, encodings = [], []
    for part in message.walk():
        content_type = part.get_content_type()
        charset = part.get_content_charset()
        is_text = content_type in ("text/plain", "text/html")
        text = _decode(part.get_payload(decode=True), charset) if is_text else None
        nodes.append(
            Node(
                content_type,
                part.get_content_disposition(),
                part.get_filename(),
                charset,
                text,
            )
        )
        encodings.append(
            _first_header(part, "content-transfer-encoding").strip().lower()
        )
    sent_at, date_source = _date(message, row.internal_ts)
    return SimpleNamespace(
        **vars(row),
        sent_at=sent_at,
        date_source=date_source,
        sender=_header_text(message, "from"),
        subject=_header_text(message, "subject"),
        is_multipart=message.is_multipart(),
        nodes=nodes,
        encodings=encodings,
        ids={
            name: re.findall("<[^>]*>", _first_header(message, name))
            for name in ("message-id", "in-reply-to", "references")
        },
    )


def normalize_nodes(message):
    """Return MIME nodes with nulls as empty strings and lowercased types and dispositions."""
    nodes = [
        Node(*(value or "" for value in node or [None] * 5))
        for node in message.nodes or []
    ]
    return [
        node._replace(
            content_type=node.content_type.lower(), disposition=node.disposition.lower()
        )
        for node in nodes
    ]


def body_texts(message):
    for subtype in ("plain", "html"):
        texts = [
            node.text
            for node in normalize_nodes(message)
            if node.content_type == f"text/{subtype}"
            and not (message.is_multipart and node.disposition == "attachment")
        ]
        if texts:
            return subtype, texts
    return "none", []


def matching_body(message):
    subtype, texts = body_texts(message)
    body = "\n".join(texts).replace("\ufffd", "")
    return flatten(body) if subtype == "html" else body


def readable_body(message):
    subtype, texts = body_texts(message)
    if subtype == "html":
        return "\n\n".join(lay_out(text) for text in texts if text).strip()
    return "\n\n".join(text.strip() for text in texts if text.strip())


def search_text(message, *flags):
    cache = vars(message).setdefault("search_texts", {})
    if flags not in cache:
        cache[flags] = " ".join(
            normalize(t, *flags) for t in (message.subject, matching_body(message))
        )
    return cache[flags]


def extension(filename):
    _, dot, suffix = filename.rpartition(".")
    return suffix.lower() if dot else ""


def blocked_files(message, extensions=EXTENSIONS):
    blocked_extensions = set(extensions) - set(IMAGE_EXTENSIONS)
    return [
        node.filename
        for node in normalize_nodes(message)
        if extension(node.filename) in blocked_extensions
        and not node.content_type.startswith("image/")
    ]


def has_attachments(message):
    return "attachment" in [node.disposition for node in normalize_nodes(message)]


def verdict(message, extensions=EXTENSIONS, keywords=KEYWORDS, flags=()):
    """Classify the message and return (outcome, detail). Keywords must already be normalized."""
    if vars(message).get("raw", b"") is None:
        return "skipped", None
    reasons = [("attachment", name) for name in blocked_files(message, extensions)]
    reasons += [
        ("keyword", word) for word in keywords if word in search_text(message, *flags)
    ]
    return reasons[0] if reasons else ("pass", None)


def outcome(message):
    return verdict(message)[0]


def is_rejected(message):
    return outcome(message) in ("attachment", "keyword")


def message_timestamp(message):
    return (message.sent_at or to_office_time(message.internal_ts)).replace(
        microsecond=0
    )


def archive_name(message):
    timestamp = re.sub("[-:]", "", message_timestamp(message).isoformat("_"))
    return f"{timestamp}_UID{message.uid}.txt"


def review_name(message):
    return f"excluded_{archive_name(message)[:8]}.csv"


def archive_text(message):
    headers = {
        "UID": message.uid,
        "Date": format_timestamp(message_timestamp(message)),
        "From": (message.sender or "").strip(),
        "Subject": (message.subject or "").strip(),
        "Attachments": has_attachments(message),
    }
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "".join(
        line + "\n" for line in [*lines, "-" * 60, clean(readable_body(message))]
    )


def address(message):
    sender = message.sender or ""
    start = sender.rfind("<")
    end = sender.find(">", start) if start >= 0 else -1
    return (sender[start + 1 : end] if end >= 0 else sender).lower().strip(" ")
