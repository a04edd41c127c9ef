"""Derive mailbox state from users' read, unread and delete actions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.clock import to_office_date
from mailsift.operators.selection import DEFAULT_LIMIT
from mailsift.sources.tables import MESSAGE_KEY

SEEN = "seen"
UNSEEN = "unseen"
EXPUNGE = "expunge"


def to_flag_events(changes: DataFrame) -> DataFrame:
    """Keep supported actions and add `deleted` and the read `flag` (changed_at, change_id, seen).

    A message's state is the `max` of each of these two columns, so it is unaffected by duplicates,
    arrival order or batching.
    """
    action = F.col("flag_action")
    flag = F.struct("changed_at", "change_id", (action == SEEN).alias("seen"))
    return changes.filter(action.isin(SEEN, UNSEEN, EXPUNGE)).withColumns(
        {"deleted": action == EXPUNGE, "flag": F.when(action != EXPUNGE, flag)}
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Aggregate each message's changes into one (mailbox, uid, deleted, flag) row."""
    return (
        to_flag_events(changes)
        .groupBy(*MESSAGE_KEY)
        .agg(*_latest_value_aggregates("deleted", "flag"))
    )


def _latest_value_aggregates(*columns: str) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def unread_spans(
    messages: DataFrame,
    changes: DataFrame,
    to_step: Callable[[str], Column],
    num_steps: int,
) -> DataFrame:
    """Return unread intervals as (mailbox, uid, internal_ts, start, stop), with `stop` exclusive.

    Mailbox state is evaluated at `num_steps` zero-based time steps, such as days or runs. `to_step`
    maps a timestamp column to the first step at which an event at that time is visible.
    """

    def assign_step(df: DataFrame, timestamp_col: str, *extra_cols: str) -> DataFrame:
        with_step = df.select(
            *MESSAGE_KEY, to_step(timestamp_col).alias("start"), *extra_cols
        )
        return with_step.filter(with_step.start < num_steps)

    arrivals = assign_step(messages, "internal_ts", "internal_ts", "seen")
    actions = assign_step(to_flag_events(changes), "changed_at", "deleted", "flag")
    state_cols = ("internal_ts", "seen", "deleted", "flag")
    events = arrivals.unionByName(actions, allowMissingColumns=True)
    merged = events.groupBy(*MESSAGE_KEY, "start").agg(
        *_latest_value_aggregates(*state_cols)
    )

    # After aggregation, a message has at most one row per step regardless of its change count.
    window = Window.partitionBy(*MESSAGE_KEY).orderBy("start")
    stop = F.lead("start", default=num_steps).over(window)
    return (
        merged.withColumns(
            {"stop": stop, **{name: F.max(name).over(window) for name in state_cols}}
        )
        .filter(
            "internal_ts is not null and deleted is not true and not coalesce(flag.seen, seen)"
        )
        .select(*MESSAGE_KEY, "internal_ts", "start", "stop")
    )


def daily_backlog(
    messages: DataFrame,
    changes: DataFrame,
    first_day: date,
    last_day: date,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each mailbox's end-of-day unread count, excess over the run limit and oldest unread.

    Each message is converted to the date ranges in which it was unread. Identical ranges are
    aggregated before being exploded into days, which avoids one row per message per day.
    """
    start_date = F.lit(first_day)
    end_date = F.lit(last_day)

    def to_day_index(timestamp_col: str) -> Column:
        return F.greatest(
            F.datediff(to_office_date(timestamp_col), start_date), F.lit(0)
        )

    spans = unread_spans(
        messages, changes, to_day_index, (last_day - first_day).days + 1
    ).select(
        "mailbox",
        F.date_add(start_date, "start").alias("day"),
        F.date_add(start_date, F.col("stop") - 1).alias("until"),
        F.lit(1).alias("unread"),
        "internal_ts",
    )
    zero_fill_spans = messages.select(
        "mailbox", start_date, end_date, F.lit(0), F.lit(None)
    )
    aggregates = F.sum("unread").alias("unread"), F.min("internal_ts").alias(
        "internal_ts"
    )
    return (
        spans.union(zero_fill_spans)
        .groupBy("mailbox", "day", "until")
        .agg(*aggregates)
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .groupBy("mailbox", "day")
        .agg(*aggregates)
        .select(
            "mailbox",
            "day",
            "unread",
            F.greatest(F.col("unread") - limit, F.lit(0)).alias("beyond_limit"),
            F.col("internal_ts").alias("oldest_unread"),
        )
    )
