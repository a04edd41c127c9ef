"""Joins, rankings and running aggregates that stay parallel on skewed data.

One mailbox, sender or thread can account for a large share of all mail. A window over such a hot
key, or a join of its rows to their own aggregate, would put all those rows in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from mailsift.storage.scratch import materialize

BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 1024

_FIELD_OVERHEAD = 16

Order = Sequence[Column | str]


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count, estimated size and extra metrics (`figures`)."""

    rows: DataFrame
    count: int
    size: int
    figures: tuple = ()

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def for_join(self, *distinct_columns: str) -> DataFrame:
        """Return the rows, or the distinct values of the given columns, broadcast only if small."""
        df = (
            self.rows.select(*distinct_columns).distinct()
            if distinct_columns
            else self.rows
        )
        return F.broadcast(df) if self.is_small else df.hint("merge")

    def narrowed(self, df: DataFrame) -> MeasuredFrame:
        """Wrap `df`, which must be no larger than this frame.

        If this frame is small, its stats serve as an upper bound and `df` is not materialized.
        """
        return (
            MeasuredFrame(df, self.count, self.size)
            if self.is_small
            else materialize_with_stats(df)
        )


def materialize_with_stats(
    df: DataFrame,
    *extra_metrics: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> MeasuredFrame:
    """Materialize `df`, observing its row count, size and any extra metrics in the same pass."""
    text_bytes = F.expr("coalesce(sum(octet_length(string(struct(*)))), 0)")
    metrics = {
        f"figure{n}": metric
        for n, metric in enumerate([F.count(F.lit(1)), text_bytes, *extra_metrics])
    }
    observation = Observation()
    df = store(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    count, size, *values = map(observation.get.get, metrics)
    return MeasuredFrame(
        df, count, size + count * len(df.columns) * _FIELD_OVERHEAD, tuple(values)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    on: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a `lookup` with few rows per key.

    A small lookup is broadcast. Otherwise `df` is salted, and each lookup row is replicated only
    for the salts that occur with its key. `df` is then read twice and should be cheap to read.
    """
    measured = (
        lookup if isinstance(lookup, MeasuredFrame) else materialize_with_stats(lookup)
    )
    if measured.is_small:
        return df.join(measured.for_join(), on, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted.select(*on, "_salt").distinct().join(measured.for_join(), on)
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a running aggregate of each of `values` per group, up to and including the current row.

    `agg_func` must be able to merge its own partial results, like `sum`, `min` and `max`. The rows
    are range-partitioned evenly, and each partition starts from the aggregate of the preceding
    ones. The partitioned rows are materialized because Spark resamples bounds on every execution.
    """
    partitioned = df.withColumns(values).repartitionByRange(*group, *order)
    partitioned = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    across_partitions = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = across_partitions.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        partitioned.groupBy(*group, "_slice")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
        .dropna("all", subset=list(values))
        .withColumn("_own", F.lit(False))
    )
    within_partition = Window.partitionBy(*group, "_slice").orderBy("_own", *order)
    running_window = within_partition.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_row_number(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column `position`."""
    return with_running_aggregates(df, group, order, F.sum, position=F.lit(1))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`."""
    if limit <= _window_group_limit_threshold(df):
        position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = df.withColumn("position", position)
    else:
        ranked = with_row_number(df, group, order)
    top = ranked.filter(F.col("position") <= limit)
    return top.withColumn("position", top.position.cast("int"))


def top_per_group_variable_limit(
    df: DataFrame, group: Sequence[str], order: Order, limit: str, limits: DataFrame
) -> DataFrame:
    """Like `top_per_group`, but with a per-group `limit` column whose values must be in `limits`.

    Groups with very large limits need a full sort, so they are ranked separately from the rest.
    """
    is_large = F.col(limit) > _window_group_limit_threshold(df)
    tiers = limits.toDF(limit).groupBy(is_large).max(limit).collect() or [(False, 1)]
    top_per_tier = (
        top_per_group(df.filter(is_large == tier), group, order, max_limit)
        for tier, max_limit in tiers
    )
    return reduce(DataFrame.unionByName, top_per_tier).filter(
        F.col("position") <= F.col(limit)
    )


def _window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest per-group limit that Spark applies within each task before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    group: Sequence[str],
    time: str,
    name: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add the struct column `name` from the latest version in each row's group as of its `time`.

    Ties on `time` go to the greatest struct; the column is null if no version matches. Rows and
    versions are unioned and scanned in time order, which avoids a pairwise join.
    """
    version_order = F.lit(1 if strictly_before else -1)
    # Rows with the same group and time need no order, but the hash lets them span partitions.
    merged = df.withColumns(
        {"_turn": F.lit(0), "_tie": F.xxhash64(*df.columns)}
    ).unionByName(
        versions.select(
            *group,
            time,
            F.struct(time, name).alias("_version"),
            version_order.alias("_turn"),
        ),
        allowMissingColumns=True,
    )
    latest = with_running_aggregates(
        merged, group, [time, "_turn", "_tie"], F.max, _version=F.col("_version")
    )
    return latest.filter("_turn = 0").select(
        *df.columns, F.col("_version")[name].alias(name)
    )
