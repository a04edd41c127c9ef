"""Expected rows for each built-in query, computed from the input `Data`."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import product
from types import SimpleNamespace

from tests.model import mail as M
from tests.model import text as T
from tests.model.data import (
    distinct,
    group_by,
    is_any_uid,
    is_uid,
    key,
    read_rule_file,
    parse_timestamp,
    valid_records,
)
from tests.model.mail import (
    is_rejected,
    to_office_time,
    outcome,
    format_timestamp,
    verdict,
)

RUN_TIME = datetime(2025, 10, 13, 10)
SIX_KEYWORDS = [*M.KEYWORDS, "スキルシート", "license", "SKILL SHEET"]
ALL_FLAGS = list(product((False, True), repeat=3))


def _date_range(first, last):
    return [first + timedelta(days) for days in range((last - first).days + 1)]


def arrival_day(message):
    return to_office_time(message.internal_ts).date()


def _passing(messages):
    return [m for m in messages if outcome(m) == "pass"]


def _count_rows(rows):
    return [(*row, count) for row, count in Counter(rows).items()]


def _ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def _newest_unread(d):
    return [[m for m in mail if not m.seen][:20] for mail in d.mailboxes.values()]


def _to_stored_row(m):
    target = (
        None
        if m.raw is None
        else M.review_name(m) if is_rejected(m) else M.archive_name(m)
    )
    return (*key(m), *verdict(m), m.sent_at, m.subject, target)


def fetch_run_default(d):
    return [_to_stored_row(m) for mail in _newest_unread(d) for m in mail]


def stream_triage(d):
    return [_to_stored_row(m) for m in d.mail if not m.seen]


def fetch_run_backfill(d):
    for mailbox, mail in d.mailboxes.items():
        n, archived = Counter(map(outcome, mail)), _passing(mail)
        yield (
            *(
                mailbox,
                len(mail),
                n["pass"],
                n["attachment"],
                n["keyword"],
                n["skipped"],
            ),
            len(mail) - n["skipped"],
            len({m.sent_at.date() for m in archived}),
            sum(len(M.archive_text(m)) for m in archived),
        )


def stored_mail_expiry(d):
    for mailbox, mail in d.mailboxes.items():
        stores = {
            "archive": [m for m in mail if outcome(m) == "pass"],
            "review": [m for m in mail if outcome(m) in ("attachment", "keyword")],
            "quarantine": [m for m in mail if outcome(m) == "skipped"],
            "audit": [m for m in mail if outcome(m) != "skipped"],
        }
        for store, stored in stores.items():
            retained = [
                m.internal_ts for m in stored if arrival_day(m) >= date(2025, 9, 13)
            ]
            if stored:
                counts = len(stored), len(stored) - len(retained), len(retained)
                yield mailbox, store, *counts, min(retained, default=None)


def requested_mail(d, request):
    """Return the request's status and selected messages (None if the request is invalid)."""
    if request.mailbox not in d.mailboxes:
        return "bad_mailbox", None
    if request.since and not parse_timestamp(f"{request.since} 00:00:00"):
        return "bad_since", None
    if (request.max_count or 0) < 0:
        return "bad_limit", None
    cutoff = 0
    if request.since:
        cutoff = date.fromisoformat(request.since).toordinal()
    elif request.last_days is not None:
        cutoff = to_office_time(request.requested_at).toordinal() - request.last_days
    candidates = [
        m
        for m in d.mailboxes[request.mailbox]
        if m.internal_ts <= request.requested_at
        and (request.all_mail or not m.seen)
        and arrival_day(m).toordinal() >= cutoff
    ]
    limit = 20 if request.max_count is None else request.max_count
    return "dry_run" if request.dry_run else "done", candidates[: limit or None]


def fetch_requests_run(d):
    for request in d.table("fetch_requests"):
        status, mail = requested_mail(d, request)
        if mail is None:
            yield request.request_id, status, None, None, None, None, None
            continue
        n = Counter([] if request.dry_run else map(outcome, mail))
        counts = n["pass"], n["attachment"] + n["keyword"], n["skipped"]
        yield request.request_id, status, len(mail), (
            mail[-1].uid if mail else None
        ), *counts


def dry_run_listing(d):
    for mail in _newest_unread(d):
        for position, m in enumerate(mail, 1):
            if m.raw is not None:
                line = f"[DRY] {format_timestamp(m.sent_at)} UID={m.uid} From={m.sender} Subj={m.subject}"
                yield *key(m), position, m.sent_at, m.sender, m.subject, line


def scheduled_fetch(d):
    days = _date_range(date(2025, 9, 1), date(2025, 10, 13))
    runs = [datetime.combine(day, time(hour)) for day in days for hour in (10, 13, 16)]
    for mail in d.mailboxes.values():
        unread, runs_by_uid = [m for m in mail if not m.seen], defaultdict(list)
        for run in runs:
            for m in [m for m in unread if to_office_time(m.internal_ts) <= run][:20]:
                runs_by_uid[m.uid].append(run)
        for m in unread:
            times = runs_by_uid[m.uid]
            yield *key(m), len(times), *(
                (times[0], times[-1], outcome(m)) if times else (None, None, "waiting")
            )


def quarantine_retry_merge(d):
    attempts = group_by(
        distinct(d.table("mail_refetches"), lambda a: a.refetch_id), key
    )
    for m in (m for m in d.mail if m.raw is None):
        successes = [a for a in attempts[key(m)] if a.raw is not None]
        result = None, None, None, "skipped", None
        if successes:
            first = min(successes, key=lambda a: (a.fetched_at, a.refetch_id))
            refetched = M.parse(
                SimpleNamespace(raw=first.raw, internal_ts=m.internal_ts)
            )
            result = (
                first.refetch_id,
                first.fetched_at,
                refetched.sent_at,
                *verdict(refetched),
            )
        yield *key(m), len(attempts[key(m)]), *result


def fetch_by_current_flags(d):
    days = _date_range(date(2025, 9, 1), date(2025, 10, 13))
    runs = [datetime.combine(day, time(hour)) for day in days for hour in (10, 13, 16)]
    attempts = sorted(
        d.table("mail_refetches"), key=lambda a: (a.fetched_at, a.refetch_id)
    )
    successes = group_by((a for a in attempts if a.raw is not None), key)

    def is_unread(m, run):
        prior_changes = [
            c for c in d.changes[key(m)] if to_office_time(c.changed_at) <= run
        ]
        return (
            to_office_time(m.internal_ts) <= run
            and _state(m, prior_changes) == "unseen"
        )

    runs_by_key = defaultdict(list)
    for mail, run in product(d.mailboxes.values(), runs):
        for m in [m for m in mail if is_unread(m, run)][:20]:
            runs_by_key[key(m)].append(run)
    for m in (m for m in d.mail if key(m) in runs_by_key):
        times, fetched = runs_by_key[key(m)], m
        stored_at = None if m.raw is None else times[0]
        if m.raw is None and (first := next(iter(successes[key(m)]), None)):
            stored_at = next(
                (run for run in times if to_office_time(first.fetched_at) <= run), None
            )
            if stored_at:
                fetched = M.parse(
                    SimpleNamespace(**vars(first), internal_ts=m.internal_ts)
                )
        yield *key(m), len(times), times[0], stored_at, *verdict(
            fetched
        ), _to_stored_row(fetched)[-1]


def review_corrections_merge(d):
    for m in d.messages:
        row = d.deciding_labels.get(key(m))
        passed = outcome(m) == "pass"
        labeled = *key(m), row and row.label, row and row.label_id
        if row.label == "offer" if row else passed:
            file = M.archive_name(m), M.archive_text(m)
            yield *labeled, "archive", (
                "unchanged" if passed else "released"
            ), *file, None, None
        elif passed:
            yield *labeled, "review", "withdrawn", None, None, "reviewer", row.label
        else:
            yield *labeled, "review", "unchanged", None, None, *verdict(m)


def retriage_after_rule_change(d):
    rulesets = d.block_lists("current"), d.block_lists("proposed")
    for m in d.messages:
        old, new = (verdict(m, *rules) for rules in rulesets)
        change = (
            "released"
            if new[0] == "pass"
            else "withdrawn" if old[0] == "pass" else "restated"
        )
        store = "archive" if new[0] == "pass" else "review"
        yield *key(m), store, *new, "unchanged" if old == new else change


# The (prefix, suffix) around the evidence in the decision log message for each outcome.
_LOG_FORMATS = {
    "attachment": ("除外: attachment (file=", ")"),
    "keyword": ("除外: keyword (hit=", ")"),
    "pass": ('通過: 案件メール (subject="', '")'),
}


def decision_audit(d):
    for m in d.messages:
        result, detail = verdict(m)
        evidence = detail or m.subject or ""
        yield RUN_TIME, *key(m), result, evidence, f"[{RUN_TIME}] " + evidence.join(
            _LOG_FORMATS[result]
        )


def archive_export(d):
    for m in _passing(d.fetched):
        yield *key(m), M.archive_name(m), M.archive_text(m), len(
            M.archive_text(m).encode()
        )


def archive_upsert(d):
    files = {
        (f.mailbox, f.file_name): (f.modified_at, f.content, "kept")
        for f in d.table("archive_files")
    }
    for m in _passing(d.fetched):
        file_key = m.mailbox, M.archive_name(m)
        change = "replaced" if file_key in files else "inserted"
        files[file_key] = (
            RUN_TIME.replace(tzinfo=M.OFFICE_TZ),
            M.archive_text(m),
            change,
        )
    return [file_key + values for file_key, values in files.items()]


def review_csv_export(d):
    for m in filter(is_rejected, d.fetched):
        record = (
            format_timestamp(RUN_TIME),
            str(m.uid),
            format_timestamp(m.sent_at),
            m.sender,
            m.subject,
            *verdict(m),
        )
        yield m.mailbox, M.archive_name(m)[:8], *record


def review_csv_append(d):
    files = d.table("review_files")
    old = {
        (f.mailbox, f.file_name): valid_records(f.content, is_any_uid) for f in files
    }
    new = group_by(
        filter(is_rejected, d.fetched), lambda m: (m.mailbox, M.review_name(m))
    )
    for file_key in {*old, *new}:
        old_uids = [int(record[1]) for record in old.get(file_key, [])]
        added = sum(m.uid not in old_uids for m in new[file_key])
        skipped = len(new[file_key]) - added
        yield *file_key, file_key not in old, len(old_uids), added, skipped, len(
            old_uids
        ) + added


def _archived_message(file):
    *headers, body = (file.content or "").split("\n", 6)
    prefixes = ["UID: ", "Date: ", "From: ", "Subject: ", "Attachments: ", "-" * 60]
    if len(headers) < 6 or not all(map(str.startswith, headers, prefixes)):
        return None
    uid, sent, sender, subject, flag, trailing = map(
        str.removeprefix, headers, prefixes
    )
    name_match = re.fullmatch(r"[0-9]{8}_[0-9]{6}_UID[0-9]+\.txt", file.file_name)
    if (
        not (
            name_match
            and is_uid(uid)
            and parse_timestamp(sent)
            and flag in ("True", "False")
        )
        or trailing
    ):
        return None
    return (
        int(uid),
        parse_timestamp(sent),
        sender,
        subject,
        flag == "True",
        body.removesuffix("\n"),
    )


def archive_files_ingest(d):
    seen_keys = set()
    for file in sorted(
        d.table("archive_files"),
        key=lambda f: (f.modified_at, f.file_name),
        reverse=True,
    ):
        values = _archived_message(file)
        if values is None:
            yield file.mailbox, file.file_name, "invalid", *[None] * 6
            continue
        message_key = file.mailbox, values[0]
        status = "superseded" if message_key in seen_keys else "current"
        yield file.mailbox, file.file_name, status, *values
        seen_keys.add(message_key)


def review_files_compact(d):
    records_by_key = defaultdict(list)
    for file in d.table("review_files"):
        for position, record in enumerate(valid_records(file.content)):
            records_by_key[file.mailbox, int(record[1])].append(
                (parse_timestamp(record[0]), file.file_name, position, record)
            )
    for message_key, records in records_by_key.items():
        last_logged, *_, latest = max(records)
        yield *message_key, len(records), min(records)[0], last_logged, parse_timestamp(
            latest[2]
        ), *latest[3:]


def filter_log_ingest(d):
    def parse_line(line):
        if line[:1] == "[" and line[20:22] == "] " and parse_timestamp(line[1:20]):
            for result, (prefix, suffix) in _LOG_FORMATS.items():
                rest = line[22 + len(prefix) :]
                if line[22:].startswith(prefix) and rest.endswith(suffix):
                    keyword = rest.removesuffix(suffix) if result == "keyword" else ""
                    return line[1:11], result, keyword
        return "", "unparsed", ""

    lines = distinct(d.table("filter_log"), lambda row: row.line_id)
    return _count_rows((row.mailbox, *parse_line(row.log_line or "")) for row in lines)


def rule_files_load(d):
    for file in d.table("rule_files"):
        rules = read_rule_file(file.content)
        values = (rules[0], rules[1], *rules[2]) if rules else [None] * 5
        yield file.config_id, file.mailbox, bool(rules), *values


def archive_reconcile(d):
    uid_matches = (
        (f.mailbox, re.search(r"_UID([0-9]{1,18})\.txt\Z", f.file_name))
        for f in d.table("archive_files")
    )
    key_sets = [
        set(map(key, d.mail)),
        {(mailbox, int(match[1])) for mailbox, match in uid_matches if match},
        {row[:2] for row in review_files_compact(d)},
    ]
    for group, keys in group_by(
        set().union(*key_sets), lambda k: (k[0], *(k in s for s in key_sets))
    ).items():
        yield *group, len(keys), min(keys)[1], max(keys)[1]


def mailbox_status(d):
    row_counts = Counter(m.mailbox for m in d.mail_rows)
    for mailbox, mail in d.mailboxes.items():
        counts = (
            len(mail),
            sum(not m.seen for m in mail),
            sum(m.raw is None for m in mail),
        )
        latest = max(m.internal_ts for m in mail)
        yield mailbox, *counts, row_counts[mailbox] - len(mail), mail[0].uid, latest


def select_since(d):
    for m in d.mail:
        if not m.seen and arrival_day(m) >= date(2025, 10, 1):
            yield *key(m), m.internal_ts, arrival_day(m), (
                None if m.raw is None else len(m.raw)
            )


def select_last_days(d):
    ages = ((m, (RUN_TIME.date() - arrival_day(m)).days) for m in d.mail)
    return [(*key(m), m.seen, m.internal_ts, age) for m, age in ages if age <= 3]


def newest_n(d):
    for mail in d.mailboxes.values():
        for position, m in enumerate(mail[:20], 1):
            yield *key(m), position, m.seen, m.internal_ts, len(mail[20:])


def _state(message, changes):
    actions = [
        "seen" if message.seen else "unseen",
        *(change.flag_action for change in changes),
    ]
    return "expunge" if "expunge" in actions else actions[-1]


def mailbox_flag_merge(d):
    for m in d.mail:
        changes = d.changes[key(m)]
        if (state := _state(m, changes)) != "expunge":
            changed_at = changes[-1].changed_at if changes else None
            yield *key(m), state == "seen", m.internal_ts, changed_at


def stream_unread_counts(d):
    for mailbox, mail in d.mailboxes.items():
        states = Counter(_state(m, d.changes[key(m)]) for m in mail)
        yield mailbox, states["unseen"], states["seen"], states["expunge"]


def unseen_backlog(d):
    def is_unread(m, day):
        prior_changes = [
            c for c in d.changes[key(m)] if to_office_time(c.changed_at).date() <= day
        ]
        return arrival_day(m) <= day and _state(m, prior_changes) == "unseen"

    for (mailbox, mail), day in product(
        d.mailboxes.items(), _date_range(date(2025, 9, 1), date(2025, 10, 12))
    ):
        unread = [m.internal_ts for m in mail if is_unread(m, day)]
        yield mailbox, day, len(unread), len(unread[20:]), min(unread, default=None)


def mime_parse(d):
    for m in d.fetched:
        headers = m.sent_at, m.sender, m.subject
        yield *key(m), m.seen, m.internal_ts, *headers, m.is_multipart, m.nodes


def mime_parts(d):
    return [
        (*key(m), idx, *node[:4])
        for m in d.fetched_rows
        for idx, node in enumerate(m.nodes)
    ]


def decode_headers(d):
    return [(*key(m), m.sender, m.subject) for m in d.fetched_rows]


def decode_payloads(d):
    nodes = ((m, idx, node) for m in d.fetched_rows for idx, node in enumerate(m.nodes))
    return [
        (*key(m), idx, n.content_type, n.text)
        for m, idx, n in nodes
        if n.text is not None
    ]


def message_datetime(d):
    return [
        (*key(m), m.sent_at, m.sent_at.date(), m.date_source) for m in d.fetched_rows
    ]


def quarantine_unreadable(d):
    for m in d.mail:
        if not m.raw:
            yield *key(m), "fetch_failed" if m.raw is None else "empty", m.raw is None
            continue
        texts = [node.text for node in m.nodes if node.text is not None]
        checks = {
            "no_date": m.date_source == "arrival",
            "no_sender": not m.sender,
            "no_subject": not m.subject,
            "no_text": not texts,
            "bad_bytes": "\ufffd" in "".join(texts),
        }
        yield from ((*key(m), problem, False) for problem in checks if checks[problem])


def charset_profile(d):
    texts = defaultdict(list)
    for m in d.fetched:
        for node, encoding in zip(m.nodes, m.encodings):
            if node.text is not None:
                texts[node.charset or "", encoding].append((key(m), node.text))
    for group, parts in texts.items():
        corrupt_count = sum("\ufffd" in text for _, text in parts)
        char_count = sum(len(text.replace("\ufffd", "")) for _, text in parts)
        yield *group, len(parts), len(dict(parts)), corrupt_count, char_count


def triage_summary(d):
    return _count_rows(
        (outcome(m), verdict(m)[1] or "") for m in d.messages if not m.seen
    )


def triage_verdict(d):
    for m in d.message_rows:
        result, detail = verdict(m)
        yield *key(
            m
        ), result == "pass", result, detail and result, detail, m.subject or ""


def triage_by_rule_file(d):
    files = defaultdict(list)
    for file in d.table("rule_files"):
        if rules := read_rule_file(file.content):
            files[file.mailbox].append((file.saved_at, file.config_id, rules))
    for m in d.messages:
        prior_files = [file for file in files[m.mailbox] if file[0] <= m.internal_ts]
        _, config_id, rules = max(prior_files, default=(None, None, ()))
        yield *key(m), config_id, *verdict(m, *rules)


def blocked_attachment(d):
    for m in d.message_rows:
        name = next(iter(M.blocked_files(m)), None)
        yield *key(m), M.has_attachments(m), name, name and M.extension(name)


def blocked_keyword(d):
    return [
        (*key(m), verdict(m, [], list(map(T.normalize, SIX_KEYWORDS)))[1])
        for m in d.message_rows
    ]


def blocked_attachment_join(d):
    min_rule_ids = {
        term: rule_id
        for rule_id, term in reversed(d.rules("current", "extension"))
        if term
    }
    for m in d.messages:
        names = M.blocked_files(m, min_rule_ids)
        ext = M.extension(names[0]) if names else None
        yield *key(m), names[0] if names else None, ext, min_rule_ids.get(ext), len(
            names
        )


def _keyword_hits(d):
    rules = [rule for rule in d.rules("current", "keyword") if rule[1]]
    return {
        key(m): [rule for rule in rules if rule[1] in M.search_text(m)]
        for m in d.messages
    }


def blocked_keyword_join(d):
    for message_key, hits in _keyword_hits(d).items():
        yield *message_key, *(hits[0] if hits else (None, None)), len(
            {word for _, word in hits}
        )


def document_keyword_screen(d):
    rules = d.rules("current", "keyword")
    for document in d.table("documents"):
        text = T.normalize(document.text)
        hits = [
            (rule_id, word, text.find(word) + 1)
            for rule_id, word in rules
            if word and word in text
        ]
        yield document.doc_id, not hits, *(hits[0] if hits else [None] * 3)


def _make_node_query(content_type, *converters):
    def query(d):
        for m in d.message_rows:
            for idx, node in enumerate(M.normalize_nodes(m)):
                if node.content_type == content_type:
                    yield *key(m), idx, *(convert(node.text) for convert in converters)

    return query


def _compose_with_strip(*steps):
    def convert(text):
        for step in steps:
            text = step(text)
        return text.strip()

    return convert


html_flat_text = _make_node_query("text/html", T.flatten)
html_layout_text = _make_node_query("text/html", T.lay_out)
reduce_noise = _make_node_query("text/plain", T.clean)
noise_footers = _make_node_query(
    "text/plain", *map(_compose_with_strip, T.FOOTERS.values())
)
noise_signature = _make_node_query(
    "text/plain",
    _compose_with_strip(T.cut_signature),
    _compose_with_strip(T.cut_signature, T.cut_ruler),
)
noise_quoted_reply = _make_node_query(
    "text/plain",
    lambda text: sum(map(T.is_quoted, text.split("\n"))),
    _compose_with_strip(T.unquote),
    _compose_with_strip(T.unquote, T.cut_reply_header),
)
noise_blank_lines = _make_node_query(
    "text/plain",
    _compose_with_strip(T.squeeze),
    _compose_with_strip(
        lambda text: text.replace("\r\n", "\n").replace("\r", "\n"), T.squeeze
    ),
)


def text_normalize(d):
    for m in d.message_rows:
        plain = "\n".join(
            node.text
            for node in M.normalize_nodes(m)
            if node.content_type == "text/plain"
        )
        yield *key(m), T.normalize(m.subject), T.normalize(plain)


def text_normalize_options(d):
    return [
        (*key(m), *f, T.normalize(m.subject, *f))
        for m in d.message_rows
        for f in ALL_FLAGS
    ]


def body_for_matching(d):
    return [(*key(m), M.body_texts(m)[0], M.matching_body(m)) for m in d.message_rows]


def body_for_archive(d):
    return [(*key(m), M.body_texts(m)[0], M.readable_body(m)) for m in d.message_rows]


def archive_render(d):
    return [(*key(m), M.archive_name(m), M.archive_text(m)) for m in d.message_rows]


def page_text_extract(d):
    for p in d.table("pages"):
        texts = (
            T.normalize(T.flatten(p.html)),
            T.clean(T.lay_out(p.html)),
            T.blank_tags(p.html),
        )
        yield p.page_id, p.url, *texts


def sender_triage_profile(d):
    for address, mail in group_by(d.messages, M.address).items():
        n = Counter(map(outcome, mail))
        keyword_counts = Counter(verdict(m)[1] for m in mail if outcome(m) == "keyword")
        times = [m.internal_ts for m in mail]
        yield (
            *(
                address,
                len(mail),
                len({m.mailbox for m in mail}),
                n["attachment"],
                n["keyword"],
            ),
            (len(mail) - n["pass"]) / len(mail),
            min(
                keyword_counts,
                key=lambda word: (-keyword_counts[word], word),
                default=None,
            ),
            *(min(times), max(times)),
        )


def daily_triage_trend(d):
    for mailbox, mail in group_by(d.messages, lambda m: m.mailbox).items():
        by_day = group_by(mail, arrival_day)
        for day in _date_range(min(by_day), max(by_day)):
            daily = [is_rejected(m) for m in by_day[day]]
            rolling = [
                is_rejected(m)
                for window_day in _date_range(day - timedelta(6), day)
                for m in by_day[window_day]
            ]
            yield mailbox, day, len(daily), sum(daily), len(rolling), sum(
                rolling
            ), _ratio(sum(rolling), len(rolling))


def late_mail_report(d):
    for day, mail in group_by(
        d.messages, lambda m: M.message_timestamp(m).date()
    ).items():
        days = list(map(arrival_day, mail))
        delays = [
            to_office_time(m.internal_ts).replace(microsecond=0)
            - M.message_timestamp(m)
            for m in mail
            if m.sent_at
        ]
        late = sum(arrival > day for arrival in days)
        early = sum(arrival < day for arrival in days)
        max_delay = int(max(delays).total_seconds()) if delays else None
        yield day, len(mail), len(mail) - len(delays), late, early, max(days), max_delay


def attachment_extension_profile(d):
    files = [
        (key(m), node)
        for m in d.messages
        for node in M.normalize_nodes(m)
        if node.filename
    ]
    for ext, parts in group_by(
        files, lambda file: M.extension(file[1].filename)
    ).items():
        image_count = sum(node.content_type.startswith("image/") for _, node in parts)
        yield ext, len(parts), len(dict(parts)), image_count, (
            len(parts) - image_count
        ) * (ext in M.EXTENSIONS)


def noise_rule_impact(d):
    texts = list(map(M.readable_body, _passing(d.messages)))
    for step_number, (name, step) in enumerate(T.CLEANING_STEPS.items(), 1):
        pairs = [(text, step(text)) for text in texts]
        changed = sum(before != after for before, after in pairs)
        chars_removed = sum(len(before) - len(after) for before, after in pairs)
        yield step_number, name, changed, chars_removed, sum(
            2 * len(after) < len(before) for before, after in pairs
        )
        texts = [after for _, after in pairs]


def archive_search(d):
    texts = [
        (m, T.normalize(f"{m.subject or ''} {T.clean(M.readable_body(m))}"))
        for m in _passing(d.messages)
    ]
    for query in ("ＪＡＶＡ", "C++", "りもーと SQL", "単価 長期"):
        counts = [
            (m, [text.count(word) for word in T.normalize(query).split()])
            for m, text in texts
        ]
        ranked = sorted(
            (-sum(n), -m.internal_ts.timestamp(), *key(m)) for m, n in counts if all(n)
        )
        yield from (
            (query, rank, *row[2:], -row[0]) for rank, row in enumerate(ranked[:20], 1)
        )


def _rule(result, detail):
    return result, M.extension(detail) if result == "attachment" else detail or ""


def rule_change_impact(d):
    old = d.block_lists("current")
    new = d.block_lists("proposed")
    for change, mail in group_by(
        d.messages, lambda m: _rule(*verdict(m, *old)) + _rule(*verdict(m, *new))
    ).items():
        yield *change, len(mail), len({m.mailbox for m in mail})


def keyword_rule_report(d):
    all_hits = [hits for hits in _keyword_hits(d).values() if hits]
    seen_keywords = set()
    for rule in d.rules("current", "keyword"):
        matches = [hits for hits in all_hits if rule in hits]
        first_hits = sum(hits[0] == rule for hits in matches)
        exclusive_hits = sum(
            {word for _, word in hits} == {rule[1]} for hits in matches
        )
        checks = {
            "empty": not rule[1],
            "duplicate": rule[1] in seen_keywords,
            "dead": not matches,
            "shadowed": not first_hits,
        }
        yield *rule, next((name for name in checks if checks[name]), "active"), len(
            matches
        ), first_hits, exclusive_hits
        seen_keywords.add(rule[1])


def rule_accuracy(d):
    for rule, mail in group_by(d.messages, lambda m: _rule(*verdict(m))).items():
        n = Counter(d.labels[key(m)] for m in mail if key(m) in d.labels)
        errors = n["candidate" if rule[0] == "pass" else "offer"]
        yield *rule, len(mail), n["offer"], n["candidate"], n["other"], _ratio(
            errors, n.total()
        )


def keyword_cover(d):
    rules, uncovered = d.rules("current", "keyword"), [
        hits for hits in _keyword_hits(d).values() if hits
    ]
    rank, total = 0, len(uncovered)
    while uncovered:
        gains = Counter(rule for hits in uncovered for rule in hits)
        best_rule = max(rules, key=gains.__getitem__)
        uncovered = [hits for hits in uncovered if best_rule not in hits]
        rank += 1
        yield rank, *best_rule, gains[best_rule], total - len(uncovered)


def keyword_hit_location(d):
    for m in (m for m in d.messages if outcome(m) == "keyword"):
        word, text = verdict(m)[1], M.search_text(m)
        in_body = word in T.normalize(T.clean(M.matching_body(m)))
        location = (
            "subject"
            if word in T.normalize(m.subject)
            else "body" if in_body else "noise"
        )
        before, _, after = text.partition(word)
        yield *key(m), word, location, text.count(word), before[-20:] + word + after[
            :20
        ]


def missed_keyword_audit(d):
    for m in _passing(d.messages):
        text_sources = [
            [
                T.normalize(text).replace(" ", "").replace("\u200b", "")
                for text in (m.subject, M.matching_body(m))
            ],
            [T.normalize(node.text) for node in M.normalize_nodes(m)],
            [T.normalize(node.filename) for node in M.normalize_nodes(m)],
        ]
        for word in M.KEYWORDS:
            match_flags = [
                any(word in text for text in texts) for texts in text_sources
            ]
            if any(match_flags):
                yield *key(m), word, *match_flags


def normalization_gain(d):
    def count_hits(word, flags):
        normalized = T.normalize(word, *flags)
        return sum(normalized in M.search_text(m, *flags) for m in d.messages)

    for word, flags in product(SIX_KEYWORDS, ALL_FLAGS):
        yield word, *flags, count_hits(word, flags), count_hits(
            word, flags
        ) - count_hits(word, ALL_FLAGS[0])


def keyword_suggestions(d):
    counts_by_label = defaultdict(Counter)
    for m in _passing(d.messages):
        text = M.search_text(m) if key(m) in d.labels else ""
        ngrams = {text[start : start + 4] for start in range(len(text) - 3)}
        terms = (
            term
            for term in ngrams
            if all(unicodedata.category(c)[0] == "L" for c in term)
        )
        counts_by_label[d.labels.get(key(m))].update(terms)
    true_pos = counts_by_label["candidate"]
    false_pos = counts_by_label["offer"]
    ranked = sorted(
        (false_pos[term] - true_pos[term], false_pos[term], term)
        for term in true_pos - false_pos
    )[:50]
    return [
        (rank, t, true_pos[t], false_pos[t], -loss)
        for rank, (loss, _, t) in enumerate(ranked, 1)
    ]


def reply_threads(d):
    for mail in group_by(d.fetched, lambda m: m.mailbox).values():
        threads = []
        for m in mail:
            ids, members = set().union(*m.ids.values()), [m]
            for thread in [thread for thread in threads if thread[0] & ids]:
                threads.remove(thread)
                ids, members = ids | thread[0], members + thread[1]
            threads.append((ids, members))
        for _, members in threads:
            size, rejected = len(members), sum(map(is_rejected, members))
            min_uid = min(m.uid for m in members)
            yield from (
                (*key(m), min_uid, size, rejected, 0 < rejected < size) for m in members
            )


def rejection_origin_trace(d):
    by_id = group_by(d.fetched, lambda m: (m.mailbox, *m.ids["message-id"][:1]))

    def find_parent(m):
        candidates = (
            by_id[m.mailbox, m.ids["in-reply-to"][0]] if m.ids["in-reply-to"] else []
        )
        return max(
            (other for other in candidates if other.uid < m.uid), key=key, default=None
        )

    for m in (m for m in d.fetched if outcome(m) == "keyword"):
        chain = [m]
        while (parent := find_parent(chain[-1])) and verdict(parent) == verdict(m):
            chain.append(parent)
        yield *key(m), verdict(m)[1], chain[-1].uid, len(chain) - 1


def stream_dedup(d):
    for m in d.mail:
        digest = None if m.raw is None else hashlib.sha256(m.raw).hexdigest()
        yield *key(m), m.seen, m.internal_ts, digest


def stream_hourly_outcomes(d):
    def get_group_key(m):
        return m.internal_ts.replace(minute=0, second=0, microsecond=0), outcome(m)

    for (start, result), mail in group_by(d.messages, get_group_key).items():
        yield start, start + timedelta(hours=1), result, len(mail), sum(
            not m.seen for m in mail
        )


def stream_daily_totals(d):
    for group, mail in group_by(
        d.messages, lambda m: (m.mailbox, M.message_timestamp(m).date())
    ).items():
        yield *group, len(_passing(mail)), sum(map(is_rejected, mail)), max(
            m.internal_ts for m in mail
        )


def stream_sender_bursts(d):
    for address, mail in group_by(
        sorted(d.messages, key=lambda m: m.internal_ts), M.address
    ).items():
        bursts = [[mail[0]]]
        for m in mail[1:]:
            if m.internal_ts - bursts[-1][-1].internal_ts > timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append(m)
        for burst in (burst for burst in bursts if address and len(burst) >= 3):
            yield address, burst[0].internal_ts, burst[-1].internal_ts, len(burst), len(
                {m.mailbox for m in burst}
            )


def stream_read_latency(d):
    for m in (m for m in d.mail if not m.seen):
        latencies = [
            c.changed_at - m.internal_ts
            for c in d.changes[key(m)]
            if c.flag_action == "seen"
        ]
        latency = min(
            (
                latency
                for latency in latencies
                if timedelta(0) <= latency <= timedelta(1)
            ),
            default=None,
        )
        read_fields = (
            (None, None)
            if latency is None
            else (
                m.internal_ts + latency,
                latency // timedelta(seconds=1),
            )
        )
        yield *key(m), m.internal_ts, *read_fields, latency is None


def stream_rule_reload(d):
    rulesets = {name: d.block_lists(name) for name in ("current", "proposed")}
    for m in d.messages:
        ruleset = "current" if arrival_day(m) < date(2025, 9, 22) else "proposed"
        yield *key(m), ruleset, *verdict(m, *rulesets[ruleset])
