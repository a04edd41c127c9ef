"""Tests for the q-gram join between texts and a large term list. All texts are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mailsift.operators import skew
from mailsift.operators.substrings import find_candidate_terms, find_contained_terms
from tests.compare import assert_rows
from tests.sample_tables import make_df

TEXTS_SCHEMA = "id int, text string"


def make_terms_df(spark, terms):
    return make_df(spark, "term string", [(term,) for term in terms])


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_join_matches_brute_force_search_across_term_lengths(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab .*\n候😀", k=n)) for n in range(120)]
    terms = [text[len(text) // 3 :][: n % 41] for n, text in enumerate(texts)]
    terms += [term[::-1] for term in terms] + ["absent", None]
    rows = [*enumerate(texts), (-1, None)]
    matches_df = find_contained_terms(
        make_df(spark, TEXTS_SCHEMA, rows), ["id"], make_terms_df(spark, terms)
    )
    valid_terms = set(filter(None, terms))
    assert_rows(
        matches_df,
        [(n, t) for n, text in enumerate(texts) for t in valid_terms if t in text],
    )


def test_common_prefix_adds_no_candidates_and_hot_term_causes_no_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    texts_df = make_df(
        spark, TEXTS_SCHEMA, [(n, f"skill sheet no. {n:05}") for n in range(3000)]
    )
    terms = ["skill sheet", *(f"skill sheet no. {n:05}" for n in range(2900, 6000))]
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        candidates_df = find_candidate_terms(
            texts_df, ["id"], make_terms_df(spark, terms)
        )
        partition_sizes = [
            n
            for _, n in candidates_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(partition_sizes) == 3000 + 100 and max(partition_sizes) < 3000 / 5


def test_checkpoint_size_does_not_grow_with_text_count(spark):
    rng = random.Random(1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    words = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(50)]
    terms_df = make_terms_df(spark, [f"{word}!" for word in words])

    def measure_checkpoint_bytes(num_texts):
        rows = [(n, " ".join(rng.sample(words, 20))) for n in range(num_texts)]
        paths_before = set(checkpoint_dir.rglob("*"))
        matches_df = find_contained_terms(
            make_df(spark, TEXTS_SCHEMA, [*rows, (-1, f"{words[0]}!")]),
            ["id"],
            terms_df,
        )
        assert_rows(matches_df, [(-1, f"{words[0]}!")])
        new_paths = set(checkpoint_dir.rglob("*")) - paths_before
        return sum(file.stat().st_size for file in new_paths if file.is_file())

    assert measure_checkpoint_bytes(5000) < 1.2 * measure_checkpoint_bytes(50)
