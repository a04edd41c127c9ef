"""Load the input tables as Python objects."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq
import yaml

from tests.model.mail import Node, parse
from tests.model.text import normalize

FLAGS = ("to_half_width", "unify_kana", "trim_spaces")


def key(row):
    return row.mailbox, row.uid


def distinct(rows, key_fn=key):
    return list({key_fn(row): row for row in rows}.values())


def group_by(rows, key_fn):
    grouped = defaultdict(list)
    for row in rows:
        grouped[key_fn(row)].append(row)
    return grouped


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text and len(text) == 19 else None


def is_uid(text):
    return bool(re.fullmatch("[0-9]{1,18}", text))


def is_any_uid(text):
    integer_match = re.fullmatch("-?[1-9][0-9]{0,18}", text)
    return is_uid(text) or bool(integer_match) and -(2**63) <= int(text) < 2**63


def valid_records(content, is_uid=is_uid):
    records = csv.reader(
        io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    )
    return [
        r
        for r in records
        if len(r) == 7
        and is_uid(r[1])
        and parse_timestamp(r[0])
        and parse_timestamp(r[2])
    ]


def read_rule_file(content):
    """Parse a YAML rule file into (extensions, keywords, flags), or return None if invalid."""

    def get_field(parent, name, expected_type):
        value = parent.get(name)
        assert value is None or type(value) is expected_type
        return value or expected_type()

    try:
        root = get_field({"root": yaml.safe_load(content or "")}, "root", dict)
        extensions = get_field(
            get_field(root, "attachments", dict), "blocked_extensions", list
        )
        keywords = get_field(get_field(root, "keywords", dict), "blocklist", list)
        normalization = dict.fromkeys(FLAGS, True) | get_field(
            root, "normalization", dict
        )
        flags = tuple(get_field(normalization, name, bool) for name in FLAGS)
        assert all(type(entry) is str for entry in extensions + keywords)
    except (yaml.YAMLError, AssertionError, ValueError):
        return None
    terms = [normalize(keyword, *flags) for keyword in keywords]
    terms = [
        term for index, term in enumerate(terms) if term and term not in terms[:index]
    ]
    return sorted({entry.lower() for entry in extensions} - {""}), terms, flags


class Data:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def message_rows(self):
        rows = self.table("messages")
        for row in rows:
            row.nodes = row.nodes and [node and Node(**node) for node in row.nodes]
        return rows

    @cached_property
    def messages(self):
        return distinct(self.message_rows)

    @cached_property
    def mail_rows(self):
        return [parse(row) for row in self.table("raw_mail")]

    @cached_property
    def fetched_rows(self):
        return [row for row in self.mail_rows if row.raw is not None]

    @cached_property
    def mail(self):
        return distinct(self.mail_rows)

    @cached_property
    def fetched(self):
        return distinct(self.fetched_rows)

    @cached_property
    def mailboxes(self):
        """Raw mail grouped by mailbox, sorted by UID in descending order."""
        return dict(
            group_by(sorted(self.mail, key=lambda m: -m.uid), lambda m: m.mailbox)
        )

    @cached_property
    def changes(self):
        """Flag changes grouped by message, in the order they are applied."""
        rows = [
            c
            for c in self.table("flag_changes")
            if c.flag_action in ("seen", "unseen", "expunge")
        ]
        return group_by(sorted(rows, key=lambda c: (c.changed_at, c.change_id)), key)

    @cached_property
    def deciding_labels(self):
        rows = sorted(
            self.table("review_labels"), key=lambda r: (r.labeled_at, r.label_id)
        )
        return {key(r): r for r in rows if r.label in ("offer", "candidate", "other")}

    @cached_property
    def labels(self):
        return {
            message_key: row.label for message_key, row in self.deciding_labels.items()
        }

    def rules(self, ruleset, kind):
        """Return (rule_id, normalized term) pairs in rule order, including empty terms."""
        rows = [
            r
            for r in self.table("filter_rules")
            if (r.ruleset, r.kind) == (ruleset, kind)
        ]
        if kind == "extension":
            return sorted((r.rule_id, (r.term or "").lower()) for r in rows)
        rows.sort(key=lambda r: (r.priority is None, r.priority or 0, r.rule_id))
        return [(r.rule_id, normalize(r.term)) for r in rows]

    def block_lists(self, ruleset):
        return [
            [term for _, term in self.rules(ruleset, k) if term]
            for k in ("extension", "keyword")
        ]
