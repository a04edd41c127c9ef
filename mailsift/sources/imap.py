"""Read mailboxes from an IMAP server in parallel, with one connection per Spark task.

Mailboxes are opened read-only and bodies are fetched with BODY.PEEK, so server flags never change.
"""

from __future__ import annotations

import imaplib
import re
import ssl
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsift.functions.text import string_array
from mailsift.sources.tables import SCHEMAS

MESSAGES_PER_LISTING = 20_000

_STATUS_ITEMS = ("messages", "unseen", "uidnext", "uidvalidity")
_ROWS_PER_BATCH = 100


@dataclass(frozen=True)
class ImapAccount:
    """IMAP connection settings and credentials. Servers limit concurrent `connections` per user."""

    host: str
    user: str
    password: str = field(repr=False)
    port: int = imaplib.IMAP4_SSL_PORT
    connections: int = 8

    def __post_init__(self):
        if not re.fullmatch(r"[^\s/]+", self.host):
            raise ValueError(f"not a host name: {self.host!r}")
        if not (self.user and self.password):
            raise ValueError("a user and a password are needed")
        if self.port not in range(1, 1 << 16) or self.connections < 1:
            raise ValueError(f"not a possible port and number of connections: {self}")

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> ImapAccount:
        """Build an account from IMAP_HOST, IMAP_USER, IMAP_PASS and the optional IMAP_PORT."""
        login = (
            settings.get(f"IMAP_{name}", "").strip()
            for name in ("HOST", "USER", "PASS")
        )
        return cls(*login, int(settings.get("IMAP_PORT", imaplib.IMAP4_SSL_PORT)))

    def connect(self) -> imaplib.IMAP4:
        context = ssl.create_default_context()
        return imaplib.IMAP4_SSL(self.host, self.port, ssl_context=context, timeout=300)


def fetch_mailbox_status(
    spark: SparkSession, account: ImapAccount, mailboxes: Sequence[str]
) -> DataFrame:
    """Return (mailbox, messages, unseen, uidnext, uidvalidity) for each mailbox.

    The job fails if the login is rejected or a mailbox is inaccessible. UIDs identify messages
    only while a mailbox's `uidvalidity` stays the same.
    """

    def request_status(client: imaplib.IMAP4, row: dict) -> Iterator[dict]:
        items = f"({' '.join(_STATUS_ITEMS).upper()})"
        reply = _check_response(client.status(_quote_mailbox(row["mailbox"]), items))[
            -1
        ]
        counts = re.findall(r"(\w+) (\d+)", reply.decode().rpartition("(")[2].lower())
        yield row | {item: int(count) for item, count in counts}

    mailbox_df = spark.tvf.explode(string_array(set(mailboxes))).toDF("mailbox")
    schema = "mailbox string, " + ", ".join(f"{item} bigint" for item in _STATUS_ITEMS)
    return _run_imap_requests(mailbox_df, account, request_status, schema)


def list_messages(status: DataFrame, account: ImapAccount) -> DataFrame:
    """List (mailbox, uid, seen, internal_ts) per message, splitting large mailboxes by UID range."""

    def request_metadata(client: imaplib.IMAP4, row: dict) -> Iterator[dict]:
        uids = f"{row['first']}:{row['last']}"
        replies = _check_response(client.uid("FETCH", uids, "(FLAGS INTERNALDATE)"))
        for reply in (reply.decode() for reply in replies if reply):
            uid_match = re.search(r"\bUID (\d+)", reply)
            date_match = re.search(r'INTERNALDATE "(.+?)"', reply)
            if uid_match and date_match:
                yield row | {
                    "uid": int(uid_match[1]),
                    "seen": "\\seen" in reply.lower(),
                    "internal_ts": parsedate_to_datetime(
                        date_match[1].replace("-", " ", 2)
                    ),
                }

    step = F.ceil(status.uidnext / F.ceil(status.messages / MESSAGES_PER_LISTING))
    uid_ranges = (
        status.where("messages > 0")
        .withColumn("first", F.explode(F.sequence(F.lit(1), status.uidnext - 1, step)))
        .select(
            "mailbox",
            "first",
            (F.least(F.col("first") + step, "uidnext") - 1).alias("last"),
        )
    )
    return _run_imap_requests(
        uid_ranges, account, request_metadata, SCHEMAS["raw_mail"]
    ).drop("raw")


def fetch_messages(metadata_df: DataFrame, account: ImapAccount) -> DataFrame:
    """Fetch the listed messages as raw mail rows. `raw` is null if the server returns no body."""

    def request_body(client: imaplib.IMAP4, row: dict) -> Iterator[dict]:
        result, replies = client.uid("FETCH", str(row["uid"]), "(BODY.PEEK[])")
        bodies = (
            reply[1] for reply in replies if result == "OK" and isinstance(reply, tuple)
        )
        yield row | {"raw": next(bodies, None)}

    return _run_imap_requests(metadata_df, account, request_body, SCHEMAS["raw_mail"])


def _run_imap_requests(
    df: DataFrame,
    account: ImapAccount,
    request_fn: Callable[[imaplib.IMAP4, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run `request_fn` on each row with its mailbox selected, logging in once per task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        requests = (row for batch in batches for row in batch.to_pylist())
        if (first := next(requests, None)) is None:
            return
        with account.connect() as client:
            client.login(account.user, account.password)
            results = []
            for mailbox, mailbox_rows in groupby(
                chain([first], requests), lambda row: row["mailbox"]
            ):
                _check_response(client.select(_quote_mailbox(mailbox), readonly=True))
                for row in mailbox_rows:
                    results += request_fn(client, row)
                    if len(results) >= _ROWS_PER_BATCH:
                        yield from pa.Table.from_pylist(
                            results, arrow_schema
                        ).to_batches()
                        results = []
        yield from pa.Table.from_pylist(results, arrow_schema).to_batches()

    partitioned_df = df.repartition(
        account.connections, *df.columns
    ).sortWithinPartitions("mailbox")
    return partitioned_df.mapInArrow(process_partition, schema)


def _quote_mailbox(mailbox: str) -> str:
    return '"' + re.sub(r'["\\]', r"\\\g<0>", mailbox) + '"'


def _check_response(response: tuple[str, list]) -> list:
    result, replies = response
    if result != "OK":
        raise ConnectionError(f"the mail server refused: {replies}")
    return replies
