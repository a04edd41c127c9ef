"""Test batch job outputs, failure recovery and idempotency."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from mailsift.operators.triage import judge
from mailsift.plans import imports
from mailsift.plans.landing import store_parsed
from mailsift.plans.mailbox_state import MailboxState, sync_flags
from mailsift.sources.tables import read_table
from tests.compare import assert_rows, get_file_mtimes
from tests.model import results
from tests.model.data import key
from tests.sample_tables import office_datetime, make_df, make_message, make_raw_message

RUN_TIME = datetime(2025, 10, 12, 10)
MIXED_OUTCOME_MAIL = [
    make_raw_message(1),
    make_raw_message(2, "候補者"),
    make_raw_message(3, None),
]


def test_flag_sync_is_idempotent_and_independent_of_batching(spark, odd, tmp_path):
    mail_df, changes_df = (
        read_table(spark, odd.folder, name) for name in ("raw_mail", "flag_changes")
    )
    state = MailboxState(spark, str(tmp_path))
    sync_flags(
        mail_df.filter("uid > 100"), changes_df.filter("change_id >= 150"), state
    )
    sync_flags(mail_df, changes_df.filter("change_id < 200"), state)
    assert_rows(state.messages(), results.mailbox_flag_merge(odd))
    assert not state.unknown.read().filter("uid = -1").isEmpty()
    mtimes_before = get_file_mtimes(tmp_path)
    state.merge(changes_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_each_message_is_stored_or_quarantined_exactly_once(spark, tmp_path):
    for _ in range(2):
        store_parsed(make_df(spark, "raw_mail", MIXED_OUTCOME_MAIL * 2), str(tmp_path))
    assert row_counts(spark, tmp_path, "messages", "quarantine") == [2, 1]


def row_counts(spark, base_dir, *tables):
    return [spark.read.parquet(str(base_dir / name)).count() for name in tables]


def test_log_import_quarantines_unparseable_lines(spark, tmp_path):
    lines = [(1, "m", "[2025-08-01 10:00:00] 除外: keyword (hit=x)"), (2, "m", "noise")]
    imports.import_filter_log(make_df(spark, "filter_log", lines), str(tmp_path))
    assert row_counts(spark, tmp_path, "audit", "audit_quarantine") == [1, 1]


def test_review_import_quarantines_invalid_records_but_not_headers(spark, tmp_path):
    header = "logged_at,uid,date,from,subject,reason,detail\r\n"
    record = "2025-08-01 10:00:00,1,2025-08-01 09:00:00,,,keyword,x\r\n"
    files = [("m", "f", header + record + record + "noise")]
    imports.import_review_files(make_df(spark, "review_files", files), str(tmp_path))
    assert row_counts(spark, tmp_path, "review", "review_quarantine") == [1, 1]


def test_archive_import_deduplicates_files_by_message(spark, tmp_path):
    text = f"UID: 1\nDate: 2025-08-01 10:00:00\nFrom: \nSubject: \nAttachments: False\n{'-' * 60}\n"
    names = ["20250801_100000_UID1.txt", "20250802_100000_UID1.txt", "notes.txt"]
    files = [("m", name, office_datetime(2025, 8, 1), text) for name in names]
    imports.import_archive_files(make_df(spark, "archive_files", files), str(tmp_path))
    assert row_counts(spark, tmp_path, "archive", "archive_quarantine") == [1, 1]


def test_rule_import_reports_invalid_files(spark, tmp_path):
    contents = ["keywords: {blocklist: [x, y]}", "["]
    files = [
        (n, "m", office_datetime(2025, 8, 1), content)
        for n, content in enumerate(contents)
    ]
    imports.import_rule_files(make_df(spark, "rule_files", files), str(tmp_path))
    assert row_counts(spark, tmp_path, "rules", "invalid_rule_files") == [2, 1]


def old_and_new_mail(spark):
    """Build raw mail with a single message date, where UIDs 1-3 arrive just before 2025-09-03."""
    midnight = office_datetime(2025, 9, 3)
    bodies = {1: "bygone", 2: "候補者", 3: None, 4: "offer", 5: "候補者", 6: None}
    arrival_times = {uid: midnight - timedelta(microseconds=uid <= 3) for uid in bodies}
    rows = [
        make_raw_message(uid, body, arrived=arrival_times[uid])
        for uid, body in bodies.items()
    ]
    dated_rows = [
        (*row[:4], row[4] and b"Date: 2 Sep 2025 10:00 +0900\r\n" + row[4])
        for row in rows
    ]
    return make_df(spark, "raw_mail", dated_rows)
