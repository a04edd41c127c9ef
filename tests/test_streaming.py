"""Tests for streaming jobs: batch replay, late data and interval triggers."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from mailsift.streaming.monitors import DailyTotals, SenderBursts
from mailsift.streaming.reading import ReadLatency, UnreadCounts
from mailsift.streaming.runtime import Trigger, read_landing_stream
from mailsift.streaming.triage import (
    ReloadableRules,
    StoredRules,
    start_judging,
    start_ingestion,
    get_verdict_table,
)
from tests.compare import assert_rows, get_file_mtimes
from tests.sample_tables import (
    arrow_table,
    office_datetime,
    make_df,
    make_message,
    make_raw_message,
)

NINE_AM = office_datetime(2025, 9, 1, 9)


class StreamHarness:
    """Manage the landing directories and checkpoint for a streaming test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        self.trigger = Trigger(str(folder / "progress"))
        self.output = str(folder / "output")

    def stream(self, table):
        return read_landing_stream(self.spark, str(self.folder / table), table)

    def land(self, table, *rows):
        self.files += 1
        (self.folder / table).mkdir(exist_ok=True)
        temp_file = self.folder / table / ".draft"
        pq.write_table(arrow_table(table, rows), temp_file)
        temp_file.rename(temp_file.with_name(f"{self.files}.parquet"))

    def forget_batch(self, batch_id):
        """Delete a batch's commit file to simulate a crash between writing output and committing."""
        for file in (self.folder / "progress" / "commits").glob(f"*{batch_id}*"):
            file.unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ingestion_deduplicates_in_the_jvm(inbox, capsys):
    inbox.land("raw_mail", make_raw_message(1))
    query = start_ingestion(inbox.stream("raw_mail"), inbox.output, inbox.trigger)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_totals_are_published_per_batch_without_double_counting(spark, inbox):
    totals = DailyTotals(spark, inbox.output)

    def run_stream():
        totals.start(inbox.stream("messages"), inbox.trigger).awaitTermination()
        return totals.read().select("saved", "rejected")

    inbox.land("messages", make_message(1), make_message(1))
    assert_rows(run_stream(), [(1, 0)])
    inbox.land("messages", make_message(1), make_message(2, "候補者"))
    assert_rows(run_stream(), [(1, 1)])
    inbox.forget_batch(1)
    assert_rows(run_stream(), [(1, 1)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_message_merges_two_bursts(spark, inbox):
    bursts = SenderBursts(spark, inbox.output)
    batches = [
        ([0, 1, 2, 62, 63, 64, 500, 501], [3, 3]),
        ([32], [7]),
        ([-30, 531], [8, 3]),
    ]
    for batch_id, (minutes, expected_sizes) in enumerate(batches):
        inbox.land(
            "messages",
            *(make_message(n, arrived=NINE_AM + timedelta(minutes=n)) for n in minutes),
        )
        inbox.forget_batch(batch_id - 1)
        bursts.start(inbox.stream("messages"), inbox.trigger).awaitTermination()
        assert_rows(bursts.read().select("messages"), zip(expected_sizes))
        if batch_id == 1:
            assert_rows(
                spark.read.parquet(bursts.runs.path).select("messages"), [(7,), (2,)]
            )


def test_read_latency_handles_out_of_order_events(spark, inbox):
    latency = ReadLatency(spark, inbox.output)

    def run_stream(*read_events):
        inbox.land(
            "flag_changes",
            *(
                (s, "INBOX", uid, NINE_AM + timedelta(0, s), "seen")
                for uid, s in read_events
            ),
        )
        streams = inbox.stream("raw_mail"), inbox.stream("flag_changes")
        latency.start(*streams, inbox.trigger).awaitTermination()
        return latency.read().select("uid", "wait_seconds")

    inbox.land("raw_mail", make_raw_message(2), make_raw_message(3))
    assert_rows(run_stream((1, 60), (2, 500), (3, 86_401)), [(2, 500), (3, None)])
    inbox.forget_batch(0)
    inbox.land("raw_mail", make_raw_message(1), make_raw_message(2))
    assert_rows(run_stream((2, 5), (3, -1)), [(1, 60), (2, 5), (3, None)])
    mtimes_before = get_file_mtimes(latency.arrivals.path)
    assert_rows(run_stream((2, 6)), [(1, 60), (2, 5), (3, None)])
    assert get_file_mtimes(latency.arrivals.path) == mtimes_before


def test_unread_counts_survive_restart_and_upsert_only_affected_blocks(spark, inbox):
    counts = UnreadCounts(spark, inbox.output)
    written_blocks = []
    original_upsert = counts.table.upsert
    counts.table.upsert = lambda blocks_df: written_blocks.append(
        original_upsert(blocks_df).toArrow()
    )

    def run_stream(*changes):
        inbox.land(
            "flag_changes",
            *((uid, "INBOX", uid, NINE_AM, action) for uid, action in changes),
        )
        counts.start(inbox.stream("flag_changes"), inbox.trigger).awaitTermination()
        return counts.read()

    counts.track(
        make_df(
            spark,
            "raw_mail",
            [make_raw_message(uid) for uid in (1, 2, 3, 10**6, 10**9)],
        )
    )
    assert_rows(run_stream((1, "seen"), (4, "seen")), [("INBOX", 4, 1, 0)])
    inbox.forget_batch(0)
    assert_rows(run_stream((1, "seen"), (2, "expunge")), [("INBOX", 3, 1, 1)])
    assert_rows(written_blocks[-1], [("INBOX", 0, 1, 1, 1)])
    counts.track(make_df(spark, "raw_mail", [make_raw_message(2), make_raw_message(4)]))
    assert_rows(run_stream(), [("INBOX", 3, 2, 1)])


def test_replayed_batch_keeps_verdicts_after_rule_change(spark, inbox):
    rules = StoredRules(spark, f"{inbox.output}/rules")
    verdicts = get_verdict_table(spark, f"{inbox.output}/v")
    rules_df = make_df(spark, "filter_rules", [(1, "strict", "keyword", 1, "offer")])
    for uid, ruleset in enumerate(("without rules", "strict")):
        rules.adopt(rules_df, ruleset)
        inbox.land("messages", make_message(uid, "offer"))
        inbox.forget_batch(0)
        start_judging(
            inbox.stream("messages"), rules, verdicts, inbox.trigger
        ).awaitTermination()
    stored_df = verdicts.read().select("uid", "ruleset", "outcome")
    assert_rows(stored_df, [(0, "without rules", "pass"), (1, "strict", "keyword")])


def test_failed_reload_keeps_last_valid_rules(tmp_path):
    rules_file = tmp_path / "rules.yml"
    rules_file.write_text("keywords: {blocklist: [a]}")
    rules = ReloadableRules(rules_file)
    for content in ("keywords: {blocklist: [b]}", "keywords: {blocklist: [c"):
        rules_file.write_text(content)
        assert rules().keywords == ("b",)
