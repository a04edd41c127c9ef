"""Streaming jobs replayed over stored tables in multiple batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.clock import start_of_day
from mailsift.queries.inputs import load_parsed_mail
from mailsift.queries.runs import OUTCOME_COLUMNS
from mailsift.queries.settings import CURRENT, PROPOSED, RULE_CHANGE_DAY, RUN_TIME
from mailsift.sources.tables import SCHEMAS, read_table
from mailsift.storage.mail_store import MailStore
from mailsift.storage.scratch import new_temp_path
from mailsift.streaming.monitors import (
    DailyTotals,
    HourlyOutcomes,
    Monitor,
    SenderBursts,
)
from mailsift.streaming.reading import ReadLatency, UnreadCounts
from mailsift.streaming.replay import Replay, run_replay
from mailsift.streaming.runtime import Trigger
from mailsift.streaming.triage import (
    StoredRules,
    start_judging,
    start_ingestion,
    start_triage,
    get_verdict_table,
)


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, *drop_columns: str
) -> Replay:
    """Create a table replay, splitting full messages across enough files to use every core.

    Narrow rows do not need the extra parallelism.
    """
    has_full_messages = table in ("raw_mail", "messages") and not drop_columns
    return Replay(
        read_table(spark, data_dir, table, spread=has_full_messages).drop(
            *drop_columns
        ),
        table,
    )


def _create_trigger(spark: SparkSession) -> Trigger:
    return Trigger(new_temp_path(spark, "progress"))


def _run_monitor(monitor: Monitor, replay: Replay) -> DataFrame:
    trigger = _create_trigger(replay.spark)
    run_replay(lambda: monitor.start(replay.stream, trigger), replay)
    return monitor.read()


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage a stream of unread mail and return where each message was stored."""
    mail = _create_replay(spark, data_dir, "raw_mail")
    trigger = _create_trigger(spark)
    store = MailStore(spark, new_temp_path(spark, "triage"))
    run_replay(
        lambda: start_triage(mail.stream, store, trigger, clock=lambda: RUN_TIME), mail
    )
    return store.outputs().select(*OUTCOME_COLUMNS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate mail, then return each stored message with its SHA-256 digest."""
    mail = _create_replay(spark, data_dir, "raw_mail")
    trigger = _create_trigger(spark)
    path = new_temp_path(spark, "landed")
    run_replay(lambda: start_ingestion(mail.stream, path, trigger), mail)
    ingested = spark.read.schema(SCHEMAS["raw_mail"]).parquet(path)
    return ingested.withColumn("sha256", F.sha2("raw", 256)).drop("raw")


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming outcome counts per arrival hour."""
    monitor = HourlyOutcomes(spark, new_temp_path(spark, "hourly"))
    return _run_monitor(monitor, _create_replay(spark, data_dir, "messages"))


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain saved and rejected message counts per mailbox and message date."""
    monitor = DailyTotals(spark, new_temp_path(spark, "daily"))
    return _run_monitor(monitor, _create_replay(spark, data_dir, "messages"))


def stream_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mass mailings as bursts of messages from one sender across mailboxes."""
    monitor = SenderBursts(spark, new_temp_path(spark, "bursts"))
    return _run_monitor(
        monitor, _create_replay(spark, data_dir, "messages", "subject", "nodes")
    )


def stream_unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain unread, read and deleted counts per mailbox from flag change events."""
    changes = _create_replay(spark, data_dir, "flag_changes")
    trigger = _create_trigger(spark)
    counts = UnreadCounts(spark, new_temp_path(spark, "unread"))
    counts.track(read_table(spark, data_dir, "raw_mail"))
    run_replay(lambda: counts.start(changes.stream, trigger), changes)
    return counts.read()


def stream_read_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival-to-read latency and identify messages still unread after a day."""
    mail = _create_replay(spark, data_dir, "raw_mail", "raw")
    changes = _create_replay(spark, data_dir, "flag_changes")
    trigger = _create_trigger(spark)
    latency = ReadLatency(spark, new_temp_path(spark, "latency"))
    run_replay(
        lambda: latency.start(mail.stream, changes.stream, trigger), mail, changes
    )
    return latency.read()


def stream_rule_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streaming mail while the stored ruleset switches from current to proposed."""
    after_change = (F.col("internal_ts") >= start_of_day(RULE_CHANGE_DAY)).cast("int")
    messages = Replay(load_parsed_mail(spark, data_dir), "messages", after_change)
    rules = StoredRules(spark, new_temp_path(spark, "rules"))
    trigger = _create_trigger(spark)
    verdicts = get_verdict_table(spark, new_temp_path(spark, "verdicts"))
    for batch_index, ruleset in enumerate((CURRENT, PROPOSED)):
        rules.adopt(read_table(spark, data_dir, "filter_rules"), ruleset)
        messages.land(batch_index)
        start_judging(messages.stream, rules, verdicts, trigger).awaitTermination()
    return verdicts.read().drop("internal_ts")
