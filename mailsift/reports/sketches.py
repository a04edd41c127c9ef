"""Approximate aggregations using mergeable sketches whose size does not grow with mail volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.clock import to_office_date
from mailsift.functions.headers import sender_address
from mailsift.operators.triage import is_rejected
from mailsift.sources.tables import select_distinct_messages
from mailsift.storage.dataset import Dataset, partition_by_columns

# 2^14 registers give a standard error of 0.8% in about 16 kB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an estimated quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_sender_sketch_table(spark: SparkSession, path: str) -> Dataset:
    """Return the table that stores the output of `build_daily_sender_sketches`.

    Stored sketches allow estimates for any period without rescanning the messages.
    """
    schema = "day date, outcome string, messages bigint, senders binary"
    return Dataset(spark, path, schema, ["day", "outcome"], partition_by_columns("day"))


def build_daily_sender_sketches(classified: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of senders per arrival day and outcome."""
    address = F.nullif(sender_address("sender"), F.lit(""))
    mail = select_distinct_messages(
        classified, "outcome", day=to_office_date("internal_ts"), address=address
    )
    return mail.groupBy("day", "outcome").agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("address", _HLL_LG_CONFIG_K).alias("senders"),
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Count messages and estimate distinct senders per outcome, by day and overall ('all')."""
    period = F.explode(F.array(sketches.day.cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("period", "outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
        )
    )


def compute_size_quantiles(raw_mail: DataFrame) -> DataFrame:
    """Estimate size quantiles of fetched mail per mailbox, with exact count, total and max size."""
    sizes = select_distinct_messages(
        raw_mail.filter("raw is not null"), size=F.length("raw").cast("bigint")
    )
    quantiles = F.percentile_approx(
        "size", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return sizes.groupBy("mailbox").agg(
        F.count("*").alias("messages"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def find_frequent_rejected_senders(
    classified: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all senders that account for at least `min_share` of the rejections.

    Counts are approximate, so senders below `min_share` may appear, but none below half of it.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1: {min_share}")
    rejected = select_distinct_messages(
        classified.filter(is_rejected()), address=sender_address("sender")
    )
    # With 100 / min_share counters, the error in an estimated share is below min_share / 30.
    top_senders = F.call_function(
        "approx_top_k",
        rejected.address,
        F.lit(round(2 / min_share)),
        F.lit(round(100 / min_share)),
    )
    return (
        rejected.filter("address != ''")
        .agg(top_senders.alias("top"), F.count("*").alias("total_rejected"))
        .select(F.inline("top").alias("address", "rejected"), "total_rejected")
        .filter(F.col("rejected") >= 0.75 * min_share * F.col("total_rejected"))
    )
