"""Small edge-case input tables: nulls, duplicates, ties, boundary timestamps and malformed text.

All messages, names, addresses and corrupt files here are synthetic test data.
"""

import base64
import csv
import io
import quopri
import random
from datetime import datetime, timedelta
from email.utils import format_datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsift.sources.tables import SCHEMAS
from tests.model.mail import OFFICE_TZ

MAILBOXES = [
    "INBOX",
    "desk/R&-D",
    "a b.c/Partner+Mail",
    "../up",
    "_hidden/.x",
    "受信箱",
    "",
    "inbox",
]

FRAGMENTS = [
    *(
        "案件のご案内",
        "Java",
        "ＪＡＶＡ javajava",
        "C++",
        "りもーと",
        "ﾘﾓｰﾄ SQL",
        "単価 長期",
        "Résumé",
    ),
    *(
        "希望単価です",
        "İpzor ΖΥΒΟΣ",
        "㈱①",
        "𠮷野家です😀",
        "No._1",
        "[要員]",
        "a,b",
        'say "hi"',
        "back\\slash",
    ),
    *("\n", "\n", "\r\n", "\r", "\n\n\n", " ", "\u3000", "\t", "\x1c", " ", " \n \n"),
    *(
        "\n-- \n",
        "\n--",
        "\n-----\r\n",
        "\n===",
        "\n> ",
        "\n\u3000>",
        "\nOn Mon, X",
        " wrote:",
        " WROTE: \n",
    ),
    *(
        "このメールは",
        "機密",
        "含まれている",
        "THIS EMAIL",
        "Confidential",
        "配信停止",
        "こちら",
        "Unsubscribed",
    ),
    *("すきるしーと", "ｽｷﾙｼｰﾄ", "LICENSE", "Skill", "Sheet", "Skill\u3000 Sheet"),
]
KEYWORD_FRAGMENTS = [
    "人材情報",
    "職務経歴書",
    "候補者",
    "\u2f08材情報",
    "候\ufffd補者",
    "候 補\u200b者",
]
MARKUP = [
    *(
        "<p>",
        "</P >",
        "<br>",
        "<BR />",
        '<br class="x">',
        "<b>候</b>補者",
        "<!-- 候補者 > x -->",
    ),
    *(
        "<script>t='</p>'</script>",
        "<STYLE a=b>p > b {}</STYLE>",
        '<img alt="a > 人材情報">',
        "1 < 2 > 0",
    ),
    *(
        "&amp;lt;",
        "&nbsp;",
        "&#20505;補者",
        "&#x8077;務",
        "&copy2",
        "&bogus;",
        "&",
        "<!DOCTYPE html>",
    ),
]
FILES = [
    *(
        ("application/pdf", name)
        for name in ("cv.PDF", 'a, "b".xlsx', "職務経歴書.docx", "x.7z")
    ),
    *(
        ("application/zip", name)
        for name in ("pdf", "a.", "a.zip.txt", "s.ｘｌｓｘ", "p.pptx", "l.png")
    ),
    ("image/png", "scan.pdf"),
    ("image/png", "候補者.png"),
]
SENDERS = [
    "A <a@x.example>",
    "営業 <A@X.example>",
    "a@x.example",
    '"B, Desk" <b@y.example>',
    "c@z.example",
]
DATES = [
    *(
        "Wed, 8 Oct 2025 15:30:00 +0000",
        "8 Oct 2025 15:30 -0000",
        "Wed, 8 Oct 2025 15:30:00 JST",
    ),
    *(
        "Sun, 9 Mar 2025 02:30:00",
        "Mon, 1 Jan 2001 23:59:59 PDT (far off)",
        "1 Sep 2025 00:10:00 -0330",
    ),
    *("31 Sep 2025 10:00:00 +0900", "1 Sep 2025 25:00:00 +0900", "unknown", "", None),
]
RULE_FILES = [
    *(
        None,
        "",
        "# nothing yet\n",
        "- pdf\n",
        "keywords: [a]\n",
        "keywords:\n  blocklist: 要員\n",
    ),
    *(
        "keywords:\n  blocklist: [a, b\n",
        "attachments:\n  blocked_extensions: [pdf, 123]\n",
    ),
    *(
        "normalization:\n  unify_kana: 'no'\n",
        "keywords:\n  blocklist: [~]\n",
        "saved: 2025-13-45\n",
    ),
    "keywords:\nattachments:\n  blocked_extensions: [PPTX, pptx, '', png, 7z]\nowner: x\n",
    "keywords:\n  blocklist: [Skill\u3000Sheet, すきるしーと, ｽｷﾙｼｰﾄ, '', 候補者]\n",
    "keywords:\n  blocklist: [ﾘﾓｰﾄ, ＪＡＶＡ]\nnormalization: {to_half_width: off, unify_kana: }\n",
    "keywords:\n  blocklist: [りもーと, '  ']\nnormalization: {trim_spaces: no}\n",
]


def office_datetime(*fields):
    return datetime(*fields, tzinfo=OFFICE_TZ)


# Timestamps at, and one microsecond either side of, the time boundaries used by the jobs.
_EDGES = [
    office_datetime(2025, 9, 15),
    office_datetime(2025, 9, 22),
    office_datetime(2025, 10, 1),
    office_datetime(2025, 10, 10),
    office_datetime(2025, 9, 3, 13),
]
EDGE_TIMES = [
    edge + timedelta(microseconds=offset) for edge in _EDGES for offset in (-1, 0, 1)
]


def text_node(text, content_type="text/plain", disposition=None):
    return content_type, disposition, None, "utf-8", text


def file_node(filename, content_type="application/pdf", disposition="attachment"):
    return content_type, disposition, filename, None, None


def make_message(
    uid, *nodes, subject="", mailbox="INBOX", arrived=None, sender="a@x.example"
):
    """Build a `messages` row. String nodes are treated as plain-text MIME parts."""
    nodes = [text_node(node) if isinstance(node, str) else node for node in nodes]
    arrived = arrived or office_datetime(2025, 9, 1, 9)
    return mailbox, uid, False, arrived, None, sender, subject, len(nodes) > 1, nodes


def make_raw_message(
    uid, body="offer", subject="s", mailbox="INBOX", arrived=None, seen=False
):
    """Build a `raw_mail` row dated at its arrival time. A None body represents a failed fetch."""
    arrived = arrived or office_datetime(2025, 9, 1, 9)
    raw = f"Date: {format_datetime(arrived)}\nFrom: a@x.example\nSubject: {subject}\n\n{body}"
    return mailbox, uid, seen, arrived, None if body is None else raw.encode()


def arrow_table(name_or_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, name_or_ddl, rows):
    """Create a DataFrame from tuples, using the named table's schema or a DDL string."""
    return spark.createDataFrame(
        arrow_table(name_or_ddl, rows), SCHEMAS.get(name_or_ddl, name_or_ddl)
    )


def write_tables(output_dir, tables):
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )


class Sampler(random.Random):
    def text(self, max_fragments=12, extra_fragments=()):
        fragments = self.choices(
            [*FRAGMENTS, *extra_fragments], k=self.randrange(max_fragments)
        )
        if self.random() < 0.15:
            fragments.insert(
                self.randint(0, len(fragments)), self.choice(KEYWORD_FRAGMENTS)
            )
        return "".join(fragments)

    def html(self):
        return self.text(20, MARKUP * 3)

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def moment(self):
        burst_start = office_datetime(2025, 9, 18, 19) + timedelta(
            minutes=self.choice([0, 1, 5, 30, 60, 91])
        )
        uniform_ts = office_datetime(2025, 8, 30) + timedelta(
            seconds=self.uniform(0, 46 * 86400)
        )
        burst_ts = burst_start + timedelta(milliseconds=self.choice([0, 0, 300, 1500]))
        return self.choice([self.choice(EDGE_TIMES), burst_ts, uniform_ts, uniform_ts])

    def envelopes(self, count):
        """Generate (mailbox, uid, seen, internal_ts) tuples.

        About half are in one mailbox, and UIDs are independent of arrival order.
        """
        uids = [*range(1, count), 2**31 + 5, 2**53 + 1]
        keys = {
            (self.choice(["INBOX", self.choice(MAILBOXES)]), self.choice(uids))
            for _ in uids
        }
        return [(*key, self.random() < 0.3, self.moment()) for key in sorted(keys)]

    def with_copies(self, rows):
        rows = [*rows, *self.choices(rows, k=len(rows) // 8), *[rows[3]] * 25]
        return self.sample(rows, len(rows))

    def node(self):
        disposition = self.choice(
            [None, None, None, "inline", "attachment", "ATTACHMENT"]
        )
        content_type, filename = self.choice(FILES)
        node = self.choice(
            [
                text_node(
                    self.text(25),
                    self.choice(["text/plain", "Text/Plain"]),
                    disposition,
                ),
                text_node(self.text(25)),
                text_node(
                    self.html(), self.choice(["text/html", "TEXT/HTML"]), disposition
                ),
                file_node(
                    filename,
                    self.choice([content_type, content_type.upper()]),
                    disposition,
                ),
            ]
        )
        return self.maybe(tuple(self.maybe(value, 0.04) for value in node), 0.03)

    def parsed(self, envelope):
        local_arrival_ts = envelope[3].replace(tzinfo=None)
        header_dates = [
            local_arrival_ts - timedelta(seconds=self.uniform(-9e4, 3e5)),
            datetime(2025, 3, 9, 2, 30),
        ]
        malformed_senders = [
            "",
            " <X> <y@q.example> ",
            "no <close",
            "c> d",
            " PAD@x.example\u3000",
        ]
        return (
            *envelope,
            self.maybe(self.choices(header_dates, [9, 1])[0]),
            self.maybe(self.choice(SENDERS * 2 + malformed_senders)),
            self.maybe(self.text(4)),
            self.random() < 0.6,
            self.maybe(
                [self.node() for _ in range(self.choice([0, 1, 1, 1, 2, 3, 5]))], 0.04
            ),
        )

    def encoded_word(self, text):
        charset = self.choice(["utf-8", "UTF-8", "x-unknown"])
        return (
            f"=?{charset}?B?{base64.b64encode(text.encode()).decode()}?="
            if text
            else ""
        )

    def entity(self, depth=0):
        """Generate the headers and body of a random MIME entity, with CRLF line endings."""
        entity_type = self.choice(
            ["text"] * 3 + ["file"] + ["container", "container", "mail"] * (depth < 2)
        )
        if entity_type == "container":
            parts = [self.entity(depth + 1) for _ in range(self.randint(1, 3))]
            delimiter = b"\r\n--=_" + b"b" * (depth + 1)
            headers = (
                b'Content-Type: Multipart/Mixed;\r\n boundary="%s"\r\n\r\n'
                % delimiter[4:]
            )
            return (
                headers
                + (delimiter + b"\r\n").join([b"Preamble", *parts])
                + delimiter
                + b"--\r\n"
            )
        if entity_type == "mail":
            return (
                b"Content-Type: message/rfc822\r\n\r\nSubject: old\r\n"
                + self.entity(depth + 1)
            )
        if entity_type == "file":
            content_type, name = self.choice(FILES)
            filename_variants = [
                f';\r\n name="{self.encoded_word(name)}"',
                f"\r\nContent-Disposition: Attachment; filename*=UTF-8''{quote(name)}",
                f"\r\nContent-Disposition: inline;\r\n filename*0*=utf-8'ja'{quote(name[:2])};"
                f"\r\n filename*1*={quote(name[2:] or ' ')}",
            ]
            return f"Content-Type: {content_type}{self.choice(filename_variants)}\r\n\r\nAAAA".encode()
        subtype = self.choice(["plain", "plain", "html"])
        text = self.html() if subtype == "html" else self.text(25)
        charset = self.choice(
            ["utf-8", "utf-8", "ISO-2022-JP", "Shift_JIS", "euc-jp", "iso-8859-1"]
        )
        payload = text.replace("\r", "").replace("\n", "\r\n").encode(charset, "ignore")
        payload += self.choices([b"", b"\xff"], [9, 1])[0]
        charset_param = self.choices(
            [f"; charset={charset}", "; charset=x-unknown", ""], [8, 1, 1]
        )[0]
        encoders = {
            "8bit": bytes,
            "BASE64": base64.encodebytes,
            "quoted-printable": quopri.encodestring,
        }
        transfer_encoding = self.choice(list(encoders))
        headers = f"Content-Type: text/{subtype}{charset_param}\r\n"
        headers += f"Content-Transfer-Encoding: {transfer_encoding}\r\n\r\n"
        return headers.encode() + encoders[transfer_encoding](payload)

    def raw(self, arrived):
        headers = {
            "Date": self.choice([format_datetime(arrived)] * 2 + [self.choice(DATES)]),
            "From": self.maybe(self.choice(SENDERS)),
            self.choice(["Subject", "SUBJECT"]): self.maybe(
                self.encoded_word(self.text(4))
            ),
            "subject": self.maybe("a second\r\n subject", 0.9),
            "Message-ID": self.maybe(f"<{self.randrange(90)}@x.example>"),
            "In-Reply-To": self.maybe(f"<{self.randrange(100)}@x.example> <open", 0.6),
            "References": self.maybe(
                f"<{self.randrange(200)}@x.example>\r\n <gone@x.example>", 0.93
            ),
        }
        header_block = "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        message = header_block.encode() + self.entity()
        return self.choices(
            [message, message.replace(b"\r\n", b"\n"), b"", None], [20, 4, 1, 3]
        )[0]

    def reply_chain(self, length):
        """Yield a chain of replies that all contain a keyword, except for one in the middle."""
        for i in range(length):
            *envelope, raw = make_raw_message(
                1000 + i, "fine" if i == 9 else "候補者", mailbox="inbox"
            )
            yield *envelope, f"Message-ID: <c{i}>\nIn-Reply-To: <c{i - 1}>\n".encode() + raw

    def flag_change(self, change_id, envelope):
        mailbox, uid, _, arrived = envelope
        day = timedelta(1)
        microsecond = timedelta(microseconds=1)
        offset = self.choice(
            [
                -microsecond,
                -3 * day,
                0 * day,
                day,
                day + microsecond,
                day * self.random(),
                9 * day,
            ]
        )
        action = self.choice(
            ["seen"] * 5 + ["unseen"] * 3 + ["expunge", "SEEN", "flagged", None]
        )
        return (
            change_id,
            mailbox,
            self.choice([uid] * 9 + [-1]),
            arrived + offset,
            action,
        )

    def request(self, request_id):
        dates = [
            "",
            "2025-09-18",
            "2025-10-01",
            "2099-01-01",
            "2025-09-31",
            "2025-9-1",
            "2025-09-01 ",
        ]
        return (
            request_id,
            self.choice(["INBOX"] * 12 + MAILBOXES + ["nowhere", None]),
            self.moment(),
            self.random() < 0.5,
            self.maybe(self.choice(dates), 0.7),
            self.maybe(self.choice([0, 1, 9, 30, -1, 2**31 - 1, -(2**31)]), 0.6),
            self.choice([None, None, 0, 1, 3, 7, 40, -3, 2**31 - 1]),
            self.random() < 0.2,
        )

    def archive_file(self):
        uid = self.randrange(12)
        name = f"202508{self.randint(10, 12)}_101010_UID{uid}.txt"
        content = (
            f"UID: {uid}\nDate: 2025-08-10 10:10:10\nFrom:  a@x.example \nSubject: \n"
            f"Attachments: True\n{'-' * 60}\n{self.text()}\nUID: 5\n"
        )
        corruptions = [
            ("08-10", "02-30"),
            ("True", "true"),
            ("-\n", "--\n"),
            ("UID: ", "UID: ５"),
            ("\n", "\r\n"),
        ]
        variants = [
            content,
            content[:-1],
            content + "\n",
            content.replace(*self.choice(corruptions)),
        ]
        content = self.choice(variants * 2 + [content[:50], "", None])
        name = self.choice([name] * 8 + [f"copy of {name}", name + "\n"])
        return self.choice(MAILBOXES[:2]), name, self.choice(EDGE_TIMES[:3]), content

    def review_file(self, uids):
        header = "logged_at uid date from subject reason detail".split()
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(header)
        for _ in range(self.randrange(25)):
            logged_at = f"2025-08-0{self.randint(1, 2)} 10:00:00"
            record = [
                logged_at,
                self.choice(uids),
                "2025-08-01 09:00:00",
                "",
                self.text(),
                "keyword",
                "x",
            ]
            malformed = [
                record[:3],
                [*record, ""],
                ["2025-02-30 10:00:00", *record[1:]],
                header,
                [],
            ]
            writer.writerow(
                self.choice(
                    [record] * 12 + malformed + [[logged_at, "1.2E+09", *record[2:]]]
                )
            )
        content = buffer.getvalue()
        return self.choice(
            [content] * 5
            + ["\ufeff" + content, content[:-2], content + 'a,"open', "", None]
        )

    def log_line(self):
        templates = [
            "除外: attachment (file={})",
            "除外: keyword (hit={})",
            '通過: 案件メール (subject="{}")',
        ]
        detail = self.choice(
            ["", "候補者", 'a "b") (c', "x\ny", "除外: keyword (hit=z)"]
        )
        logged_at = self.choice(
            ["2025-08-01 10:00:00"] * 4 + ["2025-08-02 23:59:59", "2025-08-02 23:59:60"]
        )
        line = f"[{logged_at}] {self.choice(templates).format(detail)}"
        return self.choice([line] * 8 + [line[:-1], line + "\n", " " + line, "", None])


def make_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    sampler = Sampler(seed)
    raw_envelopes = sampler.envelopes(260)
    parsed_envelopes = sampler.envelopes(320)
    raw_mail = [(*envelope, sampler.raw(envelope[3])) for envelope in raw_envelopes]
    failed_fetches = [row for row in raw_mail if row[4] is None]
    terms = {
        "keyword": [
            "候補者",
            "経歴書",
            "職務経歴書",
            "ｽｷﾙｼｰﾄ",
            "すきるしーと",
            "Skill Sheet",
            ".*",
            "[要員]",
        ]
        + ["No._", "😀", "never", " ", None, "c++", "License"],
        "extension": ["pdf", "PDF", "XLSX", "png", ".docx", "pptx", "", None],
        "note": ["案件"],
    }
    rules = [
        (ruleset, kind, sampler.choice([None, -1, 1, 1, 2, 2**31 - 1]), term)
        for ruleset in ("current", "proposed", "draft")
        for kind in terms
        for term in terms[kind]
        if sampler.random() < 0.8
    ]
    review_files = {
        (mailbox, f"excluded_{day}.csv"): sampler.review_file(
            [e[1] for e in raw_envelopes if e[0] == mailbox]
        )
        for mailbox in MAILBOXES
        for day in ("20250801", "20250918", "20251001", "../odd~2")
    }
    return {
        "raw_mail": sampler.with_copies([*raw_mail, *sampler.reply_chain(30)]),
        "messages": sampler.with_copies(
            [sampler.parsed(envelope) for envelope in parsed_envelopes]
        ),
        "mail_refetches": sampler.with_copies(
            [
                (
                    refetch_id,
                    *row[:2],
                    sampler.choice(EDGE_TIMES[:3]),
                    sampler.maybe(sampler.raw(row[3]), 0.3),
                )
                for refetch_id, row in enumerate(
                    sampler.choices(failed_fetches + raw_mail[:4], k=40)
                )
            ]
        ),
        "flag_changes": sampler.with_copies(
            [sampler.flag_change(n, sampler.choice(raw_envelopes)) for n in range(400)]
        ),
        "fetch_requests": [sampler.request(request_id) for request_id in range(200)],
        "review_labels": [
            (
                label_id,
                *sampler.choice(parsed_envelopes)[:2],
                None,
                sampler.choice(EDGE_TIMES[:2]),
                label,
            )
            for label_id, label in enumerate(
                sampler.choices(["offer", "candidate", "other", "Offer", None], k=400)
            )
        ],
        "filter_rules": [
            (rule_id, *rule)
            for rule_id, rule in enumerate(sampler.sample(rules, len(rules)))
        ],
        "rule_files": [
            (file_id, sampler.choice(MAILBOXES[:3]), sampler.moment(), content)
            for file_id, content in enumerate(RULE_FILES * 2 + RULE_FILES[-4:] * 4)
        ],
        "archive_files": list(
            {
                row[:2]: row for row in (sampler.archive_file() for _ in range(80))
            }.values()
        ),
        "review_files": [
            (*file_key, content) for file_key, content in review_files.items()
        ],
        "filter_log": sampler.with_copies(
            [(n, sampler.choice(MAILBOXES), sampler.log_line()) for n in range(150)]
        ),
        "documents": [
            (doc_id, sampler.maybe(sampler.text(15))) for doc_id in range(60)
        ],
        "pages": [
            (
                page_id,
                sampler.maybe("https://x.example/"),
                sampler.maybe(sampler.html()),
            )
            for page_id in range(60)
        ],
    }
