"""Apply reviewer labels by moving mail between the archive and the review list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import wall_clock_literal
from mailsift.operators.labels import DECISION, OFFER, deciding_labels
from mailsift.operators.message_set import MessageSet
from mailsift.operators.triage import PASS, REVIEWER, judge
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.dataset import Dataset, partition_by_day
from mailsift.storage.mail_store import ARCHIVE, QUARANTINE, MailStore
from mailsift.storage.scratch import materialize

_SCHEMA = """mailbox string, uid bigint, internal_ts timestamp, labeled_at timestamp,
    label_id bigint, label string, verdict struct<outcome: string, detail: string>"""


class Corrections:
    """Tracks the effective labels of stored mail, each with the original rule-based verdict.

    Because both are persisted, labels can arrive out of order and in arbitrary batches: a newer
    label can undo a move, and an older one is ignored.
    """

    def __init__(self, store: MailStore):
        self.store = store
        path = f"{store.path}/corrections"
        self.table = Dataset(
            store.spark, path, _SCHEMA, MESSAGE_KEY, partition_by_day("internal_ts")
        )

    def apply(
        self, review_labels: DataFrame, messages: DataFrame, run_time: datetime
    ) -> int:
        """Archive stored mail labeled as an offer and put other labeled mail on the review list.

        Returns the number of messages changed. `messages` is the parsed mail and is read only for
        those messages. Labels for mail that is not stored are ignored. Call `MailStore.publish`
        afterwards to publish the new decisions.
        """
        new_labels = deciding_labels(review_labels)
        existing = self.table.read().select(
            *MESSAGE_KEY, F.struct(*DECISION).alias("old"), "verdict"
        )
        stored = self.store.mail.read().filter(F.col("store") != QUARANTINE)
        current_verdict = F.struct("outcome", "detail")
        rule_verdict = F.col("verdict")
        label = F.col("decision.label")
        target_verdict = (
            F.when(
                label == OFFER, _verdict_struct(F.lit(PASS), F.lit(None).cast("string"))
            )
            .when(rule_verdict.outcome == PASS, _verdict_struct(F.lit(REVIEWER), label))
            .otherwise(rule_verdict)
        )
        updates = materialize(
            new_labels.join(
                stored.select(*MESSAGE_KEY, "internal_ts", "outcome", "detail"),
                MESSAGE_KEY,
            )
            .join(existing, MESSAGE_KEY, "left")
            .withColumn("decision", F.greatest(F.struct(*DECISION), "old"))
            .withColumn("verdict", F.coalesce(rule_verdict, current_verdict))
            .withColumns(
                {"wanted": target_verdict, "moves": target_verdict != current_verdict}
            )
            .filter("moves or not decision <=> old")
        )
        if updates.isEmpty():
            return 0
        # Persist the original verdicts first, because the move overwrites them.
        self.table.upsert(
            updates.select(*MESSAGE_KEY, "internal_ts", "decision.*", "verdict")
        )
        to_move = MessageSet(
            updates.filter("moves").select(*MESSAGE_KEY, "internal_ts", "wanted.*")
        )
        if to_move.count:
            self.store.move(
                to_move.pick(messages).withColumn(
                    "logged_at", wall_clock_literal(run_time)
                )
            )
        return to_move.count

    def report(self) -> DataFrame:
        """Return each stored message with its label, store, change type and output record."""
        is_archived = F.col("store") == ARCHIVE
        passed_rules = F.col("verdict.outcome") == PASS
        change = F.when(is_archived & ~passed_rules, "released").when(
            ~is_archived & passed_rules, "withdrawn"
        )
        return (
            self.store.mail.read()
            .join(self.table.read(), MESSAGE_KEY, "left")
            .select(
                *MESSAGE_KEY,
                "label",
                "label_id",
                "store",
                change.otherwise("unchanged").alias("change"),
                F.when(is_archived, F.col("target")).alias("file_name"),
                "content",
                F.when(~is_archived, F.col("outcome")).alias("reason"),
                "detail",
            )
        )


def store_by_verdict(
    messages: DataFrame,
    store: MailStore,
    run_time: datetime,
    rules: RuleSet = DEFAULT_RULES,
) -> None:
    """Triage parsed mail that is not yet stored and add it to the archive or the review list."""
    messages = store.retained(messages)
    if store.mail.exists():
        incoming = MessageSet(messages.select(*MESSAGE_KEY, "internal_ts").distinct())
        messages = incoming.not_stored_in(store.mail).pick(messages)
    store.add(
        judge(messages, rules).withColumn("logged_at", wall_clock_literal(run_time))
    )


def _verdict_struct(outcome: Column, detail: Column) -> Column:
    return F.struct(outcome.alias("outcome"), detail.alias("detail"))
