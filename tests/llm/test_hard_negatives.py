import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import hard_negatives, strassen
from mailsift.llm.hard_negatives import TopKHeaps, MiningConfig, mine_hard_negatives
from tests.compare import assert_rows
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<float>, label int"
EVERY_TENTH = "vec_id % 10 = 0"


def brute_force(rows, is_anchor, config=MiningConfig()):
    quantized = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and abs(x) < 1e6 for x in vector)
    }
    low, high = config.window
    for anchor in filter(is_anchor, quantized):
        anchor_vector, label = quantized[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, candidate))
            for n, (candidate, _) in quantized.items()
        }
        ranked = sorted(set(quantized) - {anchor}, key=lambda n: (-scores[n], n))
        negatives = [n for n in ranked if quantized[n][1] != label]
        for positive in [n for n in ranked if quantized[n][1] == label][
            : config.positives
        ]:
            positive_score = scores[positive]
            in_window = [
                n
                for n in negatives
                if low * positive_score <= 100 * scores[n] <= high * positive_score
            ]
            for rank, negative in enumerate(in_window[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def random_rows(count, dim, labels):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, 0.2, (count, dim)).astype(np.float32).tolist()
    return list(zip(range(count), vectors, rng.choice(labels, count).tolist()))


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (5, 0, 3), (17, 33, 19), (64, 64, 64), (70, 9, 131)]
)
def test_strassen_is_exact_for_any_shape(shape):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-(2**28), 2**28, dims) for dims in (shape[:2], shape[1:])
    )
    expected = (
        left.astype(object) @ right.astype(object) if shape[1] else np.zeros(shape[::2])
    )
    assert np.array_equal(strassen.multiply(left, right, leaf_size=8), expected)


def test_strassen_is_exact_despite_intermediate_overflow():
    left = np.full((4, 4), 2**62)
    right = np.eye(4, dtype=np.int64)
    assert np.array_equal(strassen.multiply(left, right, leaf_size=1), left)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    levels, original_product = [], strassen._product
    monkeypatch.setattr(
        strassen,
        "_product",
        lambda *args: levels.append(args[2]) or original_product(*args),
    )
    strassen.multiply(np.ones((60, 64), np.int64), np.ones((64, 90), np.int64))
    assert np.bincount(levels).tolist() == [49, 7, 1]


def test_top_k_heap_is_independent_of_insertion_order():
    rng = np.random.default_rng(0)
    scores = rng.integers(-3, 3, (1, 90))
    heaps = TopKHeaps(1, 20)
    for ids in np.split(rng.permutation(90), [5, 50]):
        heaps.offer(slice(0, 1), ids, scores[:, ids], (ids % 3 > 0)[None])
    expected = sorted(
        (n for n in range(90) if n % 3), key=lambda n: (-scores[0, n], n)
    )[:20]
    assert sorted(heaps.entries()[1]) == sorted(expected)


def test_edge_case_rows_and_ties_match_brute_force(spark):
    rows = random_rows(300, 40, [0, 1, 2])
    vector = rows[0][1]
    rows += [
        (400 + n, [x * (0.5 if n % 2 else 1) for x in vector], n % 4) for n in range(60)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 40,
        [0.5],
        [None] * 40,
        [math.nan],
        [math.inf],
        [3e38],
        [2.0**23],
    ]
    rows += [(1000 + 10 * n, embedding, 1) for n, embedding in enumerate(edge_cases)]
    rows += [
        rows[0],
        (-10, vector, 0),
        (None, vector, 1),
        (2000, vector, None),
        (2010, vector, 9),
    ]
    expected = list(brute_force(rows, lambda n: n % 10 == 0))
    assert len(expected) > 1500
    assert_rows(
        mine_hard_negatives(table(spark, rows, SCHEMA), F.expr(EVERY_TENTH)), expected
    )


def test_large_label_is_split_into_blocks_and_tiles(
    spark, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(hard_negatives, "_TILE_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "_TILE_CANDIDATES", 23)
    rows = random_rows(500, 5, [0, 0, 0, 0, 1, 2])
    config = MiningConfig(
        8, positives=3, negatives=4, window=(50, 100), anchor_block=15
    )
    config = replace(config, candidate_block=90)
    actual = mine_hard_negatives(
        table(spark, rows, SCHEMA), F.expr(EVERY_TENTH), config
    )
    assert_rows(actual, brute_force(rows, lambda n: n % 10 == 0, config))


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert mine_hard_negatives(table(spark, [], SCHEMA), F.lit(True)).collect() == []
    for invalid_kwargs in ({"window": (90, 30)}, {"negatives": 0}):
        with pytest.raises(ValueError):
            MiningConfig(**invalid_kwargs)
