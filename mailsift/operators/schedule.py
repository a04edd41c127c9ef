"""Compute the mail selected by scheduled runs with a message limit, for all runs at once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    from_office_micros,
    to_office_date,
    to_office_micros,
)
from mailsift.operators.selection import DEFAULT_LIMIT
from mailsift.operators.skew import top_per_group
from mailsift.sources.tables import MESSAGE_KEY

# Daily run times, in the office time zone.
RUN_TIMES = (time(10), time(13), time(16))


@dataclass(frozen=True)
class Schedule:
    """Daily runs at fixed times over a date range, numbered from 0. A limit of 0 means unlimited."""

    first_day: date
    last_day: date
    times: tuple[time, ...] = RUN_TIMES
    limit: int = DEFAULT_LIMIT

    def __post_init__(self):
        if not self.times or self.last_day < self.first_day or self.limit < 0:
            raise ValueError(f"not a possible schedule: {self}")

    @property
    def runs(self) -> int:
        return ((self.last_day - self.first_day).days + 1) * len(self.times)

    def next_run(self, instant: Column | str) -> Column:
        """Return the index of the first run at or after `instant`, or at least `runs` if none is left."""
        time_of_day = F.pmod(to_office_micros(instant), F.lit(MICROS_PER_DAY))
        earlier_runs_today = F.size(
            F.filter(self._times_of_day(), lambda run_time: run_time < time_of_day)
        )
        days = F.datediff(to_office_date(instant), F.lit(self.first_day))
        return F.greatest(days * len(self.times) + earlier_runs_today, F.lit(0))

    def time_of(self, run_index: Column) -> Column:
        """Return the wall-clock time of the run with the given index."""
        day = F.unix_date(F.lit(self.first_day)) + F.floor(run_index / len(self.times))
        time_of_day = F.get(self._times_of_day(), run_index % len(self.times))
        return from_office_micros(day * MICROS_PER_DAY + time_of_day)

    def _times_of_day(self) -> Column:
        seconds = sorted(
            run_time.hour * 3600 + run_time.minute * 60 + run_time.second
            for run_time in self.times
        )
        return F.lit([second * MICROS_PER_SECOND for second in seconds]).cast(
            "array<bigint>"
        )


def scheduled_selection(mail: DataFrame, schedule: Schedule) -> DataFrame:
    """Return (mailbox, uid, runs, first_run, last_run) for each message selected by any run.

    Runs do not mark mail as read, so a message is selected from its first run until enough higher
    uids arrive to fill the limit, and never again after that. `mail` must be deduplicated.
    """
    start = schedule.next_run("internal_ts").alias("start")
    stop = F.lit(schedule.runs).alias("stop")
    selected = newest_in_each_run(mail.select(*MESSAGE_KEY, start, stop), schedule)
    return selected.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("runs"),
        schedule.time_of(F.min("run")).alias("first_run"),
        schedule.time_of(F.max("run")).alias("last_run"),
    )


def newest_in_each_run(spans: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each span once per `run` in [`start`, `stop`) that selects its message.

    Exploding every span into its runs would multiply the row count by the number of runs. Instead,
    each span is split into aligned (dyadic) intervals of 1, 2, 4, ... runs. Only a mailbox's newest
    messages in each interval can be among the newest in a run, so only those are exploded.
    """
    widths = F.lit([1 << level for level in range(schedule.runs.bit_length())])
    boundaries_expr = "filter(array(if(low % 2 = 1, low, -1), if(high % 2 = 1, high - 1, -1)), n -> n >= 0)"

    def keep_newest(df: DataFrame, *group: str) -> DataFrame:
        if not schedule.limit:
            return df
        return top_per_group(df, ["mailbox", *group], [F.desc("uid")], schedule.limit)

    intervals = (
        spans.withColumn("width", F.explode(widths))
        .selectExpr(
            "*", "(start + width - 1) div width as low", "stop div width as high"
        )
        .filter("low < high")
        .selectExpr(*spans.columns, "width", f"explode({boundaries_expr}) as stretch")
    )
    runs_expr = (
        "explode(sequence(int(stretch * width), int((stretch + 1) * width - 1))) as run"
    )
    candidates = keep_newest(intervals, "width", "stretch").selectExpr(
        *spans.columns, runs_expr
    )
    return keep_newest(candidates, "run").select(candidates.columns)
