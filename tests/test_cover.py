"""Test multi-pass greedy set cover against a sequential reference. All hit sets are synthetic."""

import random
from collections import Counter

import pytest

from mailsift.operators import skew
from mailsift.reports import cover
from tests.compare import assert_rows
from tests.sample_tables import make_df

HIT_SETS_SCHEMA = (
    "rules array<struct<rank: bigint, rule_id: bigint, term: string>>, messages bigint"
)


def compute_spark_cover(spark, hit_sets):
    rows = [
        ([(0, rule, f"w{rule}") for rule in rules], count)
        for rules, count in hit_sets.items()
    ]
    return cover.greedy_cover_from_hit_sets(make_df(spark, HIT_SETS_SCHEMA, rows))


def compute_reference_cover(hit_sets):
    selected, total_covered = [], 0
    while hit_sets:
        gains = Counter()
        for rules, count in hit_sets.items():
            gains.update(dict.fromkeys(rules, count))
        best = min(gains, key=lambda rule: (-gains[rule], rule))
        total_covered += gains[best]
        selected.append(
            (len(selected) + 1, best, f"w{best}", gains[best], total_covered)
        )
        hit_sets = {
            rules: count for rules, count in hit_sets.items() if best not in rules
        }
    return selected


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_cover_matches_reference_for_disjoint_groups_with_ties(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng, hit_sets = random.Random(0), Counter()
    for start in range(0, 600, 4):
        for _ in range(9):
            hit_sets[
                tuple(sorted(rng.sample(range(start, start + 4), rng.randint(1, 3))))
            ] += 1
    assert_rows(compute_spark_cover(spark, hit_sets), compute_reference_cover(hit_sets))


def test_chain_of_small_overlaps_converges_in_two_passes(spark, monkeypatch):
    passes, original_claims = [], cover._claims
    monkeypatch.setattr(
        cover, "_claims", lambda *args: passes.append(1) or original_claims(*args)
    )
    hit_sets = {(n,): 10 * (n + 1) for n in range(60)} | {
        (n, n + 1): 1 for n in range(59)
    }
    assert_rows(compute_spark_cover(spark, hit_sets), compute_reference_cover(hit_sets))
    assert len(passes) == 2
