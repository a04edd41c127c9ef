import math

import numpy as np

from mailsift.llm import embedding_dedup
from mailsift.llm.embedding_dedup import PStableLSH, find_embedding_duplicates
from tests.compare import assert_rows
from tests.llm.corpus import index_by_id, components, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows):
    rows = [row for row in rows if row[0] is not None]

    def is_valid(vector, label):
        finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        return finite and any(vector) and label is not None

    unit_vectors = {
        idx: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for idx, (_, vector, label) in enumerate(rows)
        if is_valid(vector, label)
    }
    edges = [
        (a, b)
        for a, (left, left_key) in unit_vectors.items()
        for b, (right, right_key) in unit_vectors.items()
        if a != b and left_key == right_key and left @ right >= 0.98
    ]
    ids = [row[0] for row in rows]
    roots = components(ids, [(ids[a], ids[b]) for a, b in edges])
    degree = np.bincount([a for a, _ in edges], minlength=len(rows))
    return [
        (vec_id, degree[i], roots[vec_id], roots[vec_id] == vec_id)
        for i, vec_id in enumerate(ids)
    ]


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_skewed_bucket_duplicates_and_chain_match_brute_force(
    spark, nothing_broadcast, tiny_batches
):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    chain = [rng.standard_normal(16)]
    for _ in range(12):
        chain.append(make_vector_at_cosine(chain[-1], 0.985, rng))
    cluster = [
        make_vector_at_cosine(centre, cosine, rng)
        for cosine in [0.99] * 60 + [0.996, 0.999] * 25
    ]
    vectors = [
        *cluster,
        *[centre] * 30,
        3 * centre,
        *chain,
        *rng.standard_normal((40, 16)),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    assert_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA), block_size=16),
        brute_force(rows),
    )


def test_dense_clusters_are_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((2, 64))
    rows = [
        (n, make_vector_at_cosine(centres[n % 2], 0.998, rng).tolist(), 0)
        for n in range(3000)
    ]
    monkeypatch.setattr(embedding_dedup, "_check_blocks", lambda *_: 1 / 0)
    actual = find_embedding_duplicates(table(spark, rows, SCHEMA), block_size=100)
    assert_rows(actual, [(n, 1499, n % 2, n < 2) for n in range(3000)])


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_id, vector in enumerate(rng.standard_normal((600, 64))):
        neighbour = make_vector_at_cosine(
            vector, 0.980001 if pair_id < 400 else 0.979999, rng
        )
        rows += [
            (2 * pair_id, vector.tolist(), 0),
            (2 * pair_id + 1, neighbour.tolist(), 0),
        ]
    actual = index_by_id(find_embedding_duplicates(table(spark, rows, SCHEMA)))
    assert PStableLSH().recall(0.98) > 0.999
    assert sum(actual[vec_id]["n_links"] for vec_id in range(800)) >= 0.99 * 800
    assert not any(actual[vec_id]["n_links"] for vec_id in range(800, 1200))


def test_random_collisions_per_vector_do_not_grow_with_label_size():
    rng = np.random.default_rng(4)
    mean_collisions = []
    for size in (10_000, 100_000):
        lsh, vectors = PStableLSH().for_size(size, 0.98), rng.standard_normal(
            (size, 64)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        buckets = lsh.buckets(vectors)
        counts = np.concatenate(
            [np.unique_counts(bucket_ids).counts for bucket_ids in buckets.T]
        )
        mean_collisions.append(counts @ (counts - 1) / size)
        neighbour_buckets = lsh.buckets(
            np.array(
                [make_vector_at_cosine(vector, 0.98, rng) for vector in vectors[:2000]]
            )
        )
        assert (neighbour_buckets == buckets[:2000]).any(axis=1).mean() >= 0.99
    assert mean_collisions[1] < 1.5 * mean_collisions[0] < 10


def test_lsh_adapts_to_label_size_without_losing_links(spark):
    rng = np.random.default_rng(5)
    lsh = PStableLSH(chance_partners=0.01)
    assert lsh.for_size(20, 0.98) == lsh != lsh.for_size(280, 0.98)
    vectors = [
        make_vector_at_cosine(v, 0.997, rng)
        for v in np.repeat(rng.standard_normal((150, 16)), 2, 0)
    ]
    rows = [(n, vector.tolist(), int(n < 20)) for n, vector in enumerate(vectors)]
    actual = find_embedding_duplicates(table(spark, rows, SCHEMA), hashing=lsh)
    assert_rows(actual, brute_force(rows))


def test_invalid_or_incompatible_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(22, [1.0, 2.0], 1), (23, [1.0, 2.0, 0.0], 1), (24, [1.0, 2.0], 2)]
    rows += [(None, [1.0, 2.0], 1), (25, [1.0] * 5000, 1), (26, [2.0] * 5000, 1)]
    assert_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA)), brute_force(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
