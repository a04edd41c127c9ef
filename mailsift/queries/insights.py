"""Analytics queries for mail and triage rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.search import search_messages
from mailsift.operators.threads import build_conversation_threads, trace_keyword_origins
from mailsift.operators.triage import judge, filter_passing
from mailsift.queries.inputs import (
    load_current_rules,
    load_judged_raw_mail,
    load_parsed_mail,
)
from mailsift.queries.settings import CURRENT, EXTENDED_KEYWORDS, PROPOSED, SEARCHES
from mailsift.reports import content, cover, keywords, rules, sketches, traffic
from mailsift.sources.tables import read_table
from mailsift.storage.scratch import new_temp_path


def sender_triage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and rejections per sender to show who sends offers or candidate mail."""
    return traffic.build_sender_profiles(judge(load_parsed_mail(spark, data_dir)))


def daily_triage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and the rolling 7-day rejection rate per mailbox."""
    return traffic.compute_daily_trend(judge(load_parsed_mail(spark, data_dir)))


def late_mail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each day's files keep receiving late-arriving mail."""
    return traffic.summarize_late_arrivals(read_table(spark, data_dir, "messages"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random messages per day and outcome for manual review."""
    return traffic.sample_by_day_and_outcome(judge(load_parsed_mail(spark, data_dir)))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sender sketches and use them to estimate distinct senders per outcome."""
    sketch_table = sketches.get_sender_sketch_table(
        spark, new_temp_path(spark, "sender-sketches")
    )
    sketch_table.upsert(
        sketches.build_daily_sender_sketches(judge(load_parsed_mail(spark, data_dir)))
    )
    return sketches.estimate_distinct_senders(sketch_table.read())


def approx_frequent_rejected_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that each account for roughly 1% or more of all rejections."""
    return sketches.find_frequent_rejected_senders(
        judge(load_parsed_mail(spark, data_dir))
    )


def attachment_extension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and blocked attachment counts by file extension."""
    return content.extension_profile(read_table(spark, data_dir, "messages"))


def noise_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each cleaning step removes from archived mail."""
    return content.noise_impact(filter_passing(load_parsed_mail(spark, data_dir)))


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for each saved search among messages that pass triage."""
    return search_messages(filter_passing(load_parsed_mail(spark, data_dir)), SEARCHES)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes and deciding rules between the current and proposed block lists."""
    filter_rules = read_table(spark, data_dir, "filter_rules")
    return rules.change_impact(
        load_parsed_mail(spark, data_dir), filter_rules, CURRENT, PROPOSED
    )


def keyword_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits per current keyword rule and flag empty, duplicate, dead or shadowed rules."""
    return rules.keyword_contributions(
        load_parsed_mail(spark, data_dir), load_current_rules(spark, data_dir)
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare verdicts with review labels to count rejected offers and missed candidate mail."""
    labels = read_table(spark, data_dir, "review_labels")
    return rules.accuracy_by_rule(judge(load_parsed_mail(spark, data_dir)), labels)


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a small subset of the current keyword rules that rejects exactly the same messages."""
    return cover.greedy_cover(
        load_parsed_mail(spark, data_dir), load_current_rules(spark, data_dir)
    )


def keyword_hit_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match location and a context snippet for each keyword rejection."""
    return keywords.hit_locations(load_parsed_mail(spark, data_dir))


def missed_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passing messages with a blocked keyword that is split up or in unscanned content."""
    return keywords.missed_keywords(load_parsed_mail(spark, data_dir))


def normalization_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional keyword hits from each combination of normalization flags."""
    return keywords.gain_by_normalization(
        load_parsed_mail(spark, data_dir), EXTENDED_KEYWORDS
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords that would block missed candidate mail while rejecting few offers."""
    labels = read_table(spark, data_dir, "review_labels")
    return keywords.suggest_keywords(load_parsed_mail(spark, data_dir), labels)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a thread and flag threads split between archive and review."""
    return build_conversation_threads(load_judged_raw_mail(spark, data_dir))


def rejection_origin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each keyword rejection up its reply chain to the message introducing the keyword."""
    return trace_keyword_origins(load_judged_raw_mail(spark, data_dir))
