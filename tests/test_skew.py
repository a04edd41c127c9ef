"""Test the operators' skew handling by forcing their large-group code paths on small data."""

import random
from datetime import date, time, timedelta
from time import monotonic

import pytest
from pyspark.sql import functions as F

from mailsift.operators import skew
from mailsift.operators.graph import find_chain_roots, connected_components
from mailsift.operators.requests import select_requested, validate_requests
from mailsift.operators.schedule import Schedule, scheduled_selection
from tests.compare import assert_rows, collect_rows
from tests.model.data import group_by
from tests.sample_tables import office_datetime, make_df

LINKS_SCHEMA = "mailbox string, uid bigint, other bigint"


@pytest.fixture
def many_slices(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def make_skewed_rows(count, seed):
    """Generate (group, time, id) rows skewed toward one group and one time value."""
    rng = random.Random(seed)
    return [
        (rng.choice("aaaaabc"), rng.choice([50, rng.randrange(99)]), n)
        for n in range(count)
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("limit", [7, 1200])
def test_top_per_group_ranks_rows_across_partitions(spark, limit):
    rows = make_skewed_rows(2000, 1)
    sorted_groups = group_by(
        sorted(rows, key=lambda row: (-row[1], row[2])), lambda row: row[0]
    )
    expected = [
        (*row, n)
        for group in sorted_groups.values()
        for n, row in enumerate(group[:limit], 1)
    ]
    df = make_df(spark, "g string, t int, id int", rows)
    assert_rows(skew.top_per_group(df, ["g"], [F.desc("t"), "id"], limit), expected)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("strictly", [False, True])
def test_as_of_join_forward_fills_versions_across_partitions(spark, strictly):
    rows = make_skewed_rows(1500, 2)
    versions = make_skewed_rows(9, 3)

    def get_version_as_of(group, ts):
        prior_versions = [
            (t, n) for g, t, n in versions if g == group and t <= ts - strictly
        ]
        return max(prior_versions)[1:] if prior_versions else None

    left_df, right_df = (
        make_df(spark, "g string, t int, id int", data) for data in (rows, versions)
    )
    joined_df = skew.as_of_join(
        left_df, right_df.withColumn("v", F.struct("id")), ["g"], "t", "v", strictly
    )
    assert_rows(joined_df, [(*row, get_version_as_of(*row[:2])) for row in rows])


@pytest.mark.parametrize("bound", [0, 1 << 20])
def test_salted_and_broadcast_lookup_joins_match_plain_join(spark, monkeypatch, bound):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", bound)
    skewed_df = make_df(spark, "g string, t int, id int", make_skewed_rows(500, 4))
    lookup_df = make_df(
        spark, "g string, name string", [("a", "hot"), ("b", "rare"), ("z", "unused")]
    )
    joined_df = skew.lookup_join(skewed_df, lookup_df, ["g"], ["id"], "left")
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "g", "left")))


def test_broadcasts_only_within_size_threshold(spark, monkeypatch, capsys):
    materialized = skew.materialize_with_stats(spark.range(1000))
    for threshold, strategy in (
        (materialized.size, "BroadcastHashJoin"),
        (materialized.size - 1, "SortMergeJoin"),
    ):
        monkeypatch.setattr(skew, "BROADCAST_BYTES", threshold)
        spark.range(5000).join(materialized.for_join(), "id").explain()
        assert strategy in capsys.readouterr().out


@pytest.mark.parametrize("task_links", [60, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, task_links):
    chain = [("big", n, n + 1) for n in range(199)]
    star = [("big", n, 1000) for n in range(1000, 1100)]
    cycle = [("small", 1, 2), ("small", 2, 3), ("small", 3, 1), ("small", 8, 9)]
    actual = collect_rows(
        connected_components(
            make_df(spark, LINKS_SCHEMA, chain + star + cycle), task_links
        )
    )
    components = group_by(actual, lambda row: (row[0], row[2]))
    assert sorted(
        (rows[0][0], sorted(row[1] for row in rows)) for rows in components.values()
    ) == [
        ("big", list(range(200))),
        ("big", list(range(1000, 1100))),
        ("small", [1, 2, 3]),
        ("small", [8, 9]),
    ]
    assert all(
        (mailbox, label, label) in rows for (mailbox, label), rows in components.items()
    )


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_finds_roots_of_long_chain_with_branches(spark, task_links):
    edges = [("big", n, n - 1) for n in range(1, 40)] + [
        ("big", n, 20) for n in range(100, 150)
    ]
    expected = [("big", n, 0, n) for n in range(1, 40)] + [
        ("big", n, 0, 21) for n in range(100, 150)
    ]
    roots_df = find_chain_roots(
        make_df(spark, LINKS_SCHEMA, [*edges, ("small", 30, 29)]), task_links
    )
    assert_rows(roots_df, [*expected, ("small", 30, 29, 1)])


def test_many_pointer_doubling_iterations_do_not_stall_query_planner(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    edges_df = spark.range(1, 40_000).selectExpr(
        "'m' as mailbox", "id as uid", "id - 1 as other"
    )
    start_time = monotonic()
    assert (
        find_chain_roots(edges_df, 100).filter("origin = 0 and hops = uid").count()
        == 39_999
    )
    assert monotonic() - start_time < 150


def test_requests_with_large_limits_handle_skewed_arrival_times(spark):
    rng = random.Random(5)

    def random_timestamp():
        micros = rng.randrange(10 ** rng.randint(1, 10))
        return office_datetime(2025, 9, 1, 23, 59) + timedelta(microseconds=micros)

    mail = [("m", uid, False, random_timestamp()) for uid in range(3000)]
    limits = [1, 9, 10, 99, 100, 1001, 1500] * 6
    requests = [
        (n, "m", random_timestamp(), True, None, None, limit, False)
        for n, limit in enumerate(limits)
    ]
    expected_uids = (
        (r[0], [m[1] for m in mail if m[3] <= r[2]][-r[6] :]) for r in requests
    )
    mail_df = make_df(
        spark, "mailbox string, uid bigint, seen boolean, internal_ts timestamp", mail
    )
    validated_df = validate_requests(
        make_df(spark, "fetch_requests", requests), mail_df
    )
    sizes_df = select_requested(validated_df, mail_df).sizes()
    assert_rows(
        sizes_df,
        [
            (request_id, len(uids), uids[0])
            for request_id, uids in expected_uids
            if uids
        ],
    )


@pytest.mark.parametrize(
    ("limit", "runs"), [(0, [4, 2, 3]), (1, [1, None, 3]), (2, [2, 2, 3])]
)
def test_scheduled_runs_select_highest_uids_up_to_limit(spark, limit, runs):
    arrivals = [
        (1, office_datetime(2025, 8, 1)),
        (2, office_datetime(2025, 9, 2, 9)),
        (3, office_datetime(2025, 9, 1, 12)),
        (4, office_datetime(2025, 9, 3)),
    ]
    mail_df = make_df(
        spark,
        "mailbox string, uid bigint, internal_ts timestamp",
        [("m", *a) for a in arrivals],
    )
    schedule = Schedule(date(2025, 9, 1), date(2025, 9, 2), (time(17), time(9)), limit)
    runs_by_uid = dict(
        collect_rows(scheduled_selection(mail_df, schedule).select("uid", "runs"))
    )
    assert [runs_by_uid.get(uid) for uid in (1, 2, 3, 4)] == [*runs, None]
