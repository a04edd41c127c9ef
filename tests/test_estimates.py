"""Test sketch estimates and stratified samples against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailsift.queries import insights, mailboxes
from mailsift.reports import sketches, traffic
from tests.compare import assert_rows, collect_rows
from tests.model.data import group_by, key
from tests.model.mail import address, is_rejected, outcome
from tests.model.results import arrival_day


@pytest.fixture(params=["odd", "sample"])
def data(request):
    return request.getfixturevalue(request.param)


def make_rejections(spark, num_rows, sender_expr):
    return spark.range(num_rows).selectExpr(
        "'INBOX' as mailbox",
        "id as uid",
        "timestamp_seconds(id % 400 * 86400) as internal_ts",
        f"string({sender_expr}) as sender",
        "'keyword' as outcome",
    )


def test_distinct_senders(spark, data):
    groups = group_by(data.messages, lambda m: (str(arrival_day(m)), outcome(m)))
    groups |= group_by(data.messages, lambda m: ("all", outcome(m)))
    actual = collect_rows(insights.approx_distinct_senders(spark, data.folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group_key, len(messages)) for group_key, messages in groups.items()
    )
    for period, group_outcome, _, estimate in actual:
        senders = set(map(address, groups[period, group_outcome])) - {""}
        assert estimate == pytest.approx(len(senders), rel=0.05, abs=2)


def test_size_quantiles(spark, data):
    messages_by_mailbox = group_by(data.fetched, lambda m: m.mailbox)
    actual = collect_rows(mailboxes.approx_size_quantiles(spark, data.folder))
    assert sorted(row[0] for row in actual) == sorted(messages_by_mailbox)
    for mailbox, count, total_size, max_size, *estimates in actual:
        sizes = sorted(len(m.raw) for m in messages_by_mailbox[mailbox])
        assert (count, total_size, max_size) == (len(sizes), sum(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_frequent_rejected_senders(spark, data):
    exact_counts = Counter(
        filter(None, map(address, filter(is_rejected, data.messages)))
    )
    total = exact_counts.total()
    actual = collect_rows(insights.approx_frequent_rejected_senders(spark, data.folder))
    assert {
        sender for sender in exact_counts if exact_counts[sender] >= 0.01 * total
    } <= {row[0] for row in actual}
    for sender, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[sender] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[sender], abs=0.005 * total)


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    sender_expr = (
        "case when id % 100 = 0 then -1 when id % 250 = 1 then -2 else id div 2 end"
    )
    rejected_df = make_rejections(spark, 300_000, sender_expr)
    [(sender, estimate, total)] = collect_rows(
        sketches.find_frequent_rejected_senders(rejected_df)
    )
    assert (sender, total) == ("-1", 300_000) and estimate == pytest.approx(
        3000, abs=300
    )
    overall_df = sketches.estimate_distinct_senders(
        sketches.build_daily_sender_sketches(rejected_df)
    ).filter("period = 'all'")
    assert overall_df.first().senders == pytest.approx(150_000, rel=0.05)


def test_sample_covers_and_weights_every_stratum(spark, odd):
    strata = group_by(odd.messages, lambda m: (arrival_day(m), outcome(m)))
    samples = group_by(
        collect_rows(insights.review_sample(spark, odd.folder)), lambda row: row[:2]
    )
    assert set(samples) == set(strata)
    for stratum, rows in samples.items():
        size = len(strata[stratum])
        assert sorted(row[2] for row in rows) == list(range(1, min(5, size) + 1))
        assert len({row[3:5] for row in rows} & set(map(key, strata[stratum]))) == len(
            rows
        )
        assert {row[5] for row in rows} == {size}
        assert sum(row[6] for row in rows) == pytest.approx(size)


def test_sample_is_uniform_and_ignores_order_and_duplicates(spark):
    rejected_df = make_rejections(spark, 40_000, "id")
    sample_df = traffic.sample_by_day_and_outcome(rejected_df)
    reordered_df = rejected_df.union(rejected_df.filter("uid < 9000")).orderBy(
        F.desc("uid")
    )
    assert_rows(
        traffic.sample_by_day_and_outcome(reordered_df), collect_rows(sample_df)
    )
    quartile_counts = Counter(
        uid // 10_000 for (uid,) in collect_rows(sample_df.select("uid"))
    )
    assert list(quartile_counts.values()) == pytest.approx([500] * 4, abs=80)
