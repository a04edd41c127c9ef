"""Parse the decision log written by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.clock import parse_time
from mailsift.functions.records import LOG_MESSAGES

_TIMESTAMP_FORMAT = "[yyyy-MM-dd HH:mm:ss] "


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add `logged_at`, `outcome` and `evidence`; all are null if `log_line` is not a decision."""
    timestamp = parse_time(F.regexp_extract("log_line", r"\A\[(.{19})\] ", 1))
    message = F.substr("log_line", F.lit(len(_TIMESTAMP_FORMAT) + 1))
    decision_exprs = []
    for outcome, template in LOG_MESSAGES.items():
        prefix, suffix = template.split("%s")
        pattern = rf"(?s)\A\Q{prefix}\E(.*)\Q{suffix}\E\z"
        decision = F.struct(
            F.lit(outcome).alias("outcome"),
            F.regexp_extract(message, pattern, 1).alias("evidence"),
        )
        decision_exprs.append(F.when(message.rlike(pattern), decision))
    timestamped_df = lines.withColumn("logged_at", timestamp)
    parsed_df = timestamped_df.withColumn(
        "reading",
        F.when(timestamped_df.logged_at.isNotNull(), F.coalesce(*decision_exprs)),
    )
    logged_at = F.when(parsed_df.reading.isNotNull(), parsed_df.logged_at).alias(
        "logged_at"
    )
    return parsed_df.select(*lines.columns, logged_at, "reading.*")
