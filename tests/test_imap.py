"""Test IMAP ingestion using a fake `imaplib` client.

The host, user and password are dummy values, and no connection is opened.
"""

import sys
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle

from mailsift.plans.landing import land_mailboxes
from mailsift.sources import imap
from tests.compare import assert_rows
from tests.sample_tables import office_datetime

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAILBOX = 'Partner "Mail"'


class FakeImapClient:
    """Fake client that flags even UIDs as seen and fails on UID 3 unless `body` is b"mended"."""

    def __init__(self, uids, body):
        self.uids, self.body = uids, body

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        pass

    def login(self, user, password):
        assert (user, password) == ("desk", "made-up")

    def select(self, mailbox, readonly):
        assert readonly
        return (
            ("OK", [b"1"])
            if mailbox == r'"Partner \"Mail\""'
            else ("NO", [b"no such mailbox"])
        )

    def status(self, mailbox, items):
        counts = f"MESSAGES {len(self.uids)} UNSEEN 1 UIDNEXT {max(self.uids) + 1} UIDVALIDITY 7"
        return "OK", [f"{mailbox} ({counts})".encode()]

    def uid(self, command, uids, items):
        if items == "(BODY.PEEK[])":
            should_fail = uids == "3" and self.body != b"mended"
            return (
                ("NO", [None])
                if should_fail
                else ("OK", [(b"1 (BODY[] {3}", self.body), b")"])
            )
        first, last = map(int, uids.split(":"))
        template = '1 (FLAGS ({}) UID {} INTERNALDATE " 1-Sep-2025 00:00:00 +0000")'
        lines = [
            template.format("" if n % 2 else "\\Seen", n)
            for n in self.uids
            if first <= n <= last
        ]
        return "OK", [line.encode() for line in lines] or [None]


@dataclass(frozen=True)
class FakeImapAccount(imap.ImapAccount):
    uids: tuple = (1,)
    body: bytes = b""

    def connect(self):
        return FakeImapClient(self.uids, self.body)


def make_account(**kwargs):
    return FakeImapAccount("mail.example", "desk", "made-up", connections=3, **kwargs)


def test_only_new_mail_is_downloaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(imap, "MESSAGES_PER_LISTING", 2)
    for uids, body in (((1, 2, 3), b"old"), ((1, 2, 3, 4, 2**32 - 1), b"new")):
        dataset = land_mailboxes(
            spark, make_account(uids=uids, body=body), [MAILBOX], str(tmp_path)
        )
    bodies = {1: b"old", 2: b"old", 3: None, 4: b"new", 2**32 - 1: b"new"}
    expected = [
        (MAILBOX, uid, uid % 2 == 0, office_datetime(2025, 9, 1, 9), raw)
        for uid, raw in bodies.items()
    ]
    assert_rows(dataset.read(), expected)


def test_failed_fetch_is_retried_until_it_succeeds(spark, tmp_path):
    for body in (b"old", b"mended", b"new"):
        dataset = land_mailboxes(
            spark, make_account(uids=(1, 3), body=body), [MAILBOX], str(tmp_path)
        )
    assert_rows(dataset.read().select("uid", "raw"), [(1, b"old"), (3, b"mended")])


def test_mailbox_status_returns_counts_or_raises_for_unknown_mailbox(spark):
    assert_rows(
        imap.fetch_mailbox_status(spark, make_account(), [MAILBOX]),
        [(MAILBOX, 1, 1, 2, 7)],
    )
    with pytest.raises(Exception, match="no such mailbox"):
        imap.fetch_mailbox_status(spark, make_account(), ["nowhere"]).collect()


@pytest.mark.parametrize(
    "wrong", [{"IMAP_HOST": "a b"}, {"IMAP_PASS": " "}, {"IMAP_PORT": "70000"}]
)
def test_settings_are_validated_and_repr_omits_password(wrong):
    settings = {
        "IMAP_HOST": " mail.example ",
        "IMAP_USER": "desk",
        "IMAP_PASS": "made-up",
    }
    assert "made-up" not in repr(imap.ImapAccount.from_settings(settings))
    with pytest.raises(ValueError):
        imap.ImapAccount.from_settings(settings | wrong)
