"""Select mail for a whole table of run requests at once.

Joining each request to its mailbox's mail would be quadratic for a busy mailbox. Instead, mail is
pre-aggregated into nested blocks of arrival time: days, five minutes, seconds and microseconds.
A request's time range is a sequence of whole blocks, whose aggregates provide its counts.
Individual messages are ranked only if the limit is exceeded, and then only the newest messages of
the few candidate blocks.

`mail` always has one (mailbox, uid, seen, internal_ts) row per message. A block is subdivided only
if a request falls within it, so most messages belong to one or two blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.binding import built_once
from mailsift.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_to,
    to_office_date,
    to_office_micros,
    parse_date,
    to_office_time,
    truncate_to_seconds,
)
from mailsift.functions.text import null_to_empty
from mailsift.operators.message_set import ARRIVAL
from mailsift.operators.selection import DEFAULT_LIMIT
from mailsift.operators.skew import lookup_join, top_per_group_variable_limit
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.scratch import materialize

DONE, DRY_RUN = "done", "dry_run"

_BLOCK_WIDTHS = (MICROS_PER_DAY, 300 * MICROS_PER_SECOND, MICROS_PER_SECOND, 1)
_SIBLING_KEY = ["mailbox", "all_mail", "width", "parent"]
_BLOCK_KEY = [*_SIBLING_KEY, "start"]
# The block key without `all_mail`, the flag that distinguishes all mail from unread mail.
_PERIOD_KEY = ["mailbox", "width", "parent", "start"]
_REQUEST_COLUMNS = ["request_id", "requested_at", "dry_run", "limit"]

# Cap on day offsets to avoid overflow in microseconds. No mail is this far from any request.
_MAX_DAYS = 10_000_000


def validate_requests(requests: DataFrame, mail: DataFrame) -> DataFrame:
    """Add each request's `status`, `limit` (0 for unlimited) and `cutoff` in office-time micros."""
    since = parse_date(requests.since)
    status = (
        F.when(F.isnull("known"), "bad_mailbox")
        .when((null_to_empty("since") != "") & since.isNull(), "bad_since")
        .when(requests.max_count < 0, "bad_limit")
        .when(requests.dry_run, DRY_RUN)
        .otherwise(DONE)
    )
    lookback_days = F.greatest(
        F.least("last_days", F.lit(_MAX_DAYS)), F.lit(-_MAX_DAYS)
    )
    lookback_start = F.when(
        F.isnotnull("last_days"),
        F.unix_date(to_office_date("requested_at")) - lookback_days,
    )
    mailboxes = mail.select("mailbox", F.lit(True).alias("known")).distinct()
    return lookup_join(
        requests, mailboxes, ["mailbox"], ["request_id"], "left"
    ).withColumns(
        {
            "status": status,
            "limit": F.coalesce("max_count", F.lit(DEFAULT_LIMIT)),
            "cutoff": F.coalesce(F.unix_date(since), lookback_start) * MICROS_PER_DAY,
        }
    )


@dataclass(frozen=True)
class Selection:
    """The `mail` selected per request: whole `blocks`, or individual `picks` if over the limit."""

    mail: DataFrame
    blocks: DataFrame
    picks: DataFrame

    def sizes(self) -> DataFrame:
        """Return (request_id, selected, lowest_uid) for each request with a non-empty selection."""
        block_sizes = self.blocks.select("request_id", "size", "lowest")
        partial_sizes = block_sizes.union(
            self.picks.select("request_id", F.lit(1), "uid")
        )
        return partial_sizes.groupBy("request_id").agg(
            F.sum("size").alias("selected"), F.min("lowest").alias("lowest_uid")
        )

    def wanted(self) -> DataFrame:
        """Return each selected message with its first run time as `logged_at`, ignoring dry runs."""
        first_requested_at = F.min("requested_at")
        blocks = (
            self.blocks.filter("not dry_run")
            .groupBy(*_BLOCK_KEY)
            .agg(first_requested_at.alias("requested_at"))
        )
        block_messages = _messages_in_blocks(self.mail, blocks)
        return (
            block_messages.select(*ARRIVAL, "requested_at")
            .union(self.picks.filter("not dry_run").select(*ARRIVAL, "requested_at"))
            .groupBy(*ARRIVAL)
            .agg(
                truncate_to_seconds(to_office_time(first_requested_at)).alias(
                    "logged_at"
                )
            )
        )

    def count(self, facts: DataFrame, **conditions: Column) -> DataFrame:
        """Count the selected messages whose `facts` row meets each condition, per non-dry run."""
        indicators = {
            name: condition.cast("bigint") for name, condition in conditions.items()
        }
        sums = [F.sum(name).alias(name) for name in conditions]
        mail = materialize(self.mail.join(facts, MESSAGE_KEY).withColumns(indicators))
        per_block = _aggregate_by_block(mail, *sums)
        block_counts = lookup_join(
            self.blocks.filter("not dry_run"), per_block, _BLOCK_KEY, ["request_id"]
        )
        pick_counts = self.picks.filter("not dry_run").join(mail, MESSAGE_KEY)
        counts = block_counts.select("request_id", *indicators).union(
            pick_counts.select("request_id", *indicators)
        )
        return counts.groupBy("request_id").agg(*sums)


def select_requested(validated: DataFrame, mail: DataFrame) -> Selection:
    """Select the eligible messages with the highest uids for each valid request."""
    valid_requests = materialize(validated.filter(validated.status.isin(DONE, DRY_RUN)))
    mail = materialize(_with_depth(mail, valid_requests))
    covered_blocks = _with_uid_lower_bound(_find_covered_blocks(valid_requests, mail))
    covered_blocks = materialize(
        covered_blocks.filter("floor is null or highest >= floor")
    )
    picks = _select_highest_uids(covered_blocks.filter("floor is not null"), mail)
    return Selection(mail, covered_blocks.filter("floor is null"), materialize(picks))


def _with_depth(mail: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `depth`, the number of block levels at which requests may need each message."""
    day_width, slot_width = _BLOCK_WIDTHS[:2]
    end = to_office_micros("requested_at") + 1
    arrival = to_office_micros("internal_ts")
    request_days = requests.groupBy("mailbox", floor_to(end, day_width).alias("day"))
    request_days = request_days.agg(
        F.collect_set(floor_to(end, slot_width)).alias("slots")
    )
    in_request_slot = F.array_contains("slots", floor_to(arrival, slot_width))
    depth = (
        F.when(in_request_slot, len(_BLOCK_WIDTHS))
        .when(~in_request_slot, 2)
        .otherwise(1)
        .alias("depth")
    )
    dated_mail = mail.withColumn("day", floor_to(arrival, day_width))
    dated_mail = lookup_join(
        dated_mail, request_days, ["mailbox", "day"], salt_by=["uid"], how="left"
    )
    return dated_mail.select(*mail.columns, depth)


def _find_covered_blocks(requests: DataFrame, mail: DataFrame) -> DataFrame:
    """Join each request to the blocks in its time range, with each block's size and uid range.

    The blocks before a timestamp are the earlier siblings of its enclosing blocks at every width.
    """
    blocks = _aggregate_by_block(
        mail.withColumns({"size": F.lit(1), "lowest": mail.uid, "highest": mail.uid}),
        F.sum("size").alias("size"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    periods = requests.select(
        *_REQUEST_COLUMNS,
        "mailbox",
        "all_mail",
        "cutoff",
        F.inline(_enclosing_blocks("requested_at", 1)),
    )
    periods = periods.withColumnRenamed("start", "end")
    siblings = lookup_join(periods, blocks, _SIBLING_KEY, salt_by=["request_id"])
    return siblings.filter("start < end and start >= coalesce(cutoff, start)")


def _with_uid_lower_bound(covered_blocks: DataFrame) -> DataFrame:
    """Add `floor`, a uid with at least `limit` messages at or above it, if the limit is exceeded."""
    request_window = Window.partitionBy("request_id")
    reaches_limit = F.sum("size").over(
        request_window.orderBy(F.desc("lowest"))
    ) >= F.col("limit")
    exceeds_limit = (F.col("limit") > 0) & (
        F.sum("size").over(request_window) > F.col("limit")
    )
    candidate_bounds = covered_blocks.withColumn(
        "floor", F.when(reaches_limit, F.col("lowest"))
    )
    return candidate_bounds.withColumn(
        "floor", F.when(exceeds_limit, F.max("floor").over(request_window))
    )


def _select_highest_uids(candidate_blocks: DataFrame, mail: DataFrame) -> DataFrame:
    """Return each request's top `limit` messages by uid, merged from the top of each of its blocks.

    The join key includes the digit count of `position`, so a request joins at most ten times its
    own limit per block, however large the limits of other requests are.
    """
    by_uid = [F.desc("uid")]
    limits = candidate_blocks.select("limit")
    block_bounds = candidate_blocks.groupBy(*_BLOCK_KEY).agg(
        F.max("limit").alias("most"), F.min("floor").alias("least")
    )
    block_messages = _messages_in_blocks(mail, block_bounds).filter("uid >= least")
    top_per_block = top_per_group_variable_limit(
        block_messages, _BLOCK_KEY, by_uid, "most", limits
    )
    top_per_block = top_per_block.selectExpr("*", "length(string(position)) as digits")
    request_buckets = candidate_blocks.selectExpr(
        "*", "explode(sequence(1, length(string(limit)))) as digits"
    )
    candidates = (
        lookup_join(
            request_buckets,
            top_per_block,
            [*_BLOCK_KEY, "digits"],
            salt_by=["request_id"],
        )
        .filter("position <= limit and uid >= floor")
        .select(*_REQUEST_COLUMNS, *ARRIVAL)
    )
    return top_per_group_variable_limit(
        candidates, ["request_id"], by_uid, "limit", limits
    )


@built_once
def _enclosing_blocks(instant: str, later: int = 0) -> Column:
    """Return the (width, parent, start) blocks containing `instant` + `later` micros, widest first."""
    starts = [
        floor_to(to_office_micros(instant) + later, width) for width in _BLOCK_WIDTHS
    ]
    parents = [F.lit(0), *starts]
    blocks = (
        F.struct(
            F.lit(width).alias("width"), parent.alias("parent"), start.alias("start")
        )
        for width, parent, start in zip(_BLOCK_WIDTHS, parents, starts)
    )
    return F.array(*blocks)


def _explode_blocks(mail: DataFrame) -> DataFrame:
    return mail.select(
        "*", F.inline(F.slice(_enclosing_blocks("internal_ts"), 1, F.col("depth")))
    )


def _messages_in_blocks(mail: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the messages that belong to the given blocks."""
    return lookup_join(
        _explode_blocks(mail), blocks, _PERIOD_KEY, salt_by=["uid"]
    ).filter("all_mail or not seen")


def _aggregate_by_block(mail: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each block by rolling up the partial aggregates of its read and unread mail."""
    scopes = F.expr("explode(if(seen, array(true), array(true, false)))")
    by_seen = _explode_blocks(mail).groupBy(*_PERIOD_KEY, "seen").agg(*aggregates)
    return by_seen.withColumn("all_mail", scopes).groupBy(*_BLOCK_KEY).agg(*aggregates)
