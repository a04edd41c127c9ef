"""Streaming ingestion and classification of incoming mail."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.clock import wall_clock_literal
from mailsift.operators.copies import first_deliveries, first_deliveries_salted
from mailsift.operators.message_set import ARRIVAL, MessageSet
from mailsift.operators.parsing import parse_mail
from mailsift.operators.rule_table import judge_by_ruleset
from mailsift.operators.triage import judge_fetched
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, SCHEMAS, select_distinct_messages
from mailsift.storage import filesystem
from mailsift.storage.dataset import Dataset, partition_by_day
from mailsift.storage.mail_store import MailStore
from mailsift.storage.scratch import materialize
from mailsift.streaming.runtime import Trigger, get_current_batch

log = logging.getLogger(__name__)

_VERDICT_SCHEMA = """mailbox string, uid bigint, internal_ts timestamp, ruleset string,
    outcome string, detail string"""
_PARSED_COLUMNS = [
    *ARRIVAL,
    "fetched",
    "sent_at",
    "sender",
    "subject",
    "is_multipart",
    "nodes",
]


def start_triage(
    raw_mail: DataFrame,
    store: MailStore,
    trigger: Trigger,
    clock: Callable[[], datetime],
    rules: Callable[[], RuleSet] = lambda: DEFAULT_RULES,
) -> StreamingQuery:
    """Triage all unread mail as it arrives. `clock` and `rules` are called once per batch.

    Mail is parsed map-side, so attachments are never shuffled. Messages are deduplicated using
    streaming state, so a batch is appended to its day partitions without reading existing data.
    The store is checked for duplicates only when a batch is retried after a restart, or once other
    jobs have written to it between runs of this one.
    """

    def process_batch(batch_df: DataFrame) -> None:
        delivery = get_current_batch(store.spark)
        if not store.is_all_new(delivery):
            batch_df = materialize(batch_df)
            batch_df = (
                MessageSet(batch_df.select(*ARRIVAL))
                .not_stored_in(store.mail)
                .pick(batch_df)
            )
        timestamped = batch_df.withColumn("logged_at", wall_clock_literal(clock()))
        store.add(judge_fetched(timestamped, rules()), delivery)
        store.publish()

    store.require_writable()
    parsed = parse_mail(raw_mail.filter(~raw_mail.seen)).select(*_PARSED_COLUMNS)
    return trigger.for_each_batch(first_deliveries(parsed), process_batch)


class ReloadableRules:
    """Callable that reloads and returns the rules in a YAML file, allowing edits while a job runs.

    The file must be valid at startup. If a reload fails, the last valid rules stay active.
    """

    def __init__(self, file: Path):
        self.file = file
        self.rules = RuleSet.from_yaml(file.read_text("utf-8"))

    def __call__(self) -> RuleSet:
        try:
            self.rules = RuleSet.from_yaml(self.file.read_text("utf-8"))
        except (ValueError, OSError) as error:
            log.warning(
                "keeping the previous rules, since %s is unusable: %s", self.file, error
            )
        return self.rules


def start_ingestion(raw_mail: DataFrame, path: str, trigger: Trigger) -> StreamingQuery:
    """Deduplicate incoming messages and append each to a Parquet table exactly once."""
    writer = (
        first_deliveries_salted(raw_mail)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return trigger.start(raw_mail.sparkSession, writer)


class StoredRules:
    """Versioned store for a streaming job's active ruleset, which can be replaced at runtime.

    Each version has its own Parquet folder, so a running batch keeps the version it started with.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def adopt(self, filter_rules: DataFrame, ruleset: str) -> None:
        """Save one ruleset from a rule table as a new version, active from the next batch on."""
        versions = filesystem.glob_paths(self.spark, self.path, "version=*")
        next_version = int(versions[-1].removeprefix("version=")) + 1 if versions else 1
        folder = f"{self.path}/version={next_version:06d}"
        filter_rules.filter(filter_rules.ruleset == ruleset).hint(
            "rebalance"
        ).write.parquet(folder)
        filesystem.write_json_metadata(
            self.spark, f"{folder}/_adopted.json", {"ruleset": ruleset}
        )

    def load(self) -> tuple[DataFrame, str]:
        """Return the rules and ruleset name of the latest committed version."""
        for version in reversed(
            filesystem.glob_paths(self.spark, self.path, "version=*")
        ):
            folder = f"{self.path}/{version}"
            if metadata := filesystem.read_json_metadata(
                self.spark, f"{folder}/_adopted.json"
            ):
                reader = self.spark.read.schema(SCHEMAS["filter_rules"])
                return reader.parquet(filesystem.literal(folder)), metadata["ruleset"]
        raise LookupError(f"no rules are stored in {self.path}")


def get_verdict_table(spark: SparkSession, path: str) -> Dataset:
    """Return the `start_judging` table of verdicts and rulesets, partitioned by arrival day."""
    return Dataset(
        spark, path, _VERDICT_SCHEMA, MESSAGE_KEY, partition_by_day("internal_ts")
    )


def start_judging(
    messages: DataFrame, rules: StoredRules, verdict_table: Dataset, trigger: Trigger
) -> StreamingQuery:
    """Classify parsed mail with the active ruleset. Existing verdicts are never updated.

    Duplicates share an arrival day, so a batch checks only its own partitions for earlier verdicts.
    """

    def process_batch(batch_df: DataFrame) -> None:
        filter_rules, ruleset = rules.load()
        classified = judge_by_ruleset(batch_df, filter_rules, ruleset)
        verdicts = select_distinct_messages(
            classified, "internal_ts", "outcome", "detail", ruleset=F.lit(ruleset)
        )
        verdicts = materialize(verdicts)
        verdict_table.insert_new(verdicts, verdict_table.partitions_of(verdicts))

    return trigger.for_each_batch(messages, process_batch)
