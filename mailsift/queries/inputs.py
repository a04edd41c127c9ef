"""Input loaders shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.rule_table import RuleTable
from mailsift.operators.triage import judge_raw
from mailsift.queries.settings import CURRENT
from mailsift.sources.tables import read_table


def load_parsed_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `messages` table, distributed across partitions for text processing."""
    return read_table(spark, data_dir, "messages", spread=True)


def load_judged_raw_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the `raw_mail` table, then triage it with the default rules."""
    return judge_raw(read_table(spark, data_dir, "raw_mail", spread=True))


def load_current_rules(spark: SparkSession, data_dir: str) -> RuleTable:
    return RuleTable(read_table(spark, data_dir, "filter_rules"), CURRENT)
