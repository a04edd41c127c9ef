import random
import re

import pytest
import xxhash

from mailsift.llm import simhash
from tests.compare import assert_rows
from tests.llm.corpus import (
    components,
    rows_with_ids,
    make_edge_case_documents,
    table,
    words,
)


def fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return signed(bits)


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force(fingerprints, max_distance=3):
    edges = [
        (left_id, right_id)
        for left_id, left_bits in fingerprints
        for right_id, right_bits in fingerprints
        if ((left_bits ^ right_bits) % 2**64).bit_count() <= max_distance
    ]
    roots = components([doc_id for doc_id, _ in fingerprints], edges)
    return [
        (doc_id, bits, roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, bits in fingerprints
    ]


def test_handles_duplicates_near_duplicates_ties_and_edge_cases(spark):
    rows = [
        (1, "Two words"),
        (2, "two words"),
        (3, "two \n WORDS"),
        (4, "a tie of two"),
    ]
    for copy_id in range(10, 50):
        edited_words = words(600, copy_id % 2)
        edited_words[copy_id * 7] = "edited" * (copy_id % 3)
        rows.append((copy_id, " ".join(edited_words)))
    rows += make_edge_case_documents()
    expected = brute_force(
        [(doc_id, fingerprint(text)) for doc_id, text in rows_with_ids(rows)]
    )
    assert sum(not is_canonical for *_, is_canonical in expected) > 35
    assert_rows(simhash.simhash_duplicates(table(spark, rows)), expected)


@pytest.mark.parametrize(
    ("max_distance", "task_size"), [(0, 1000), (3, 1000), (3, 40), (6, 150)]
)
def test_trie_join_matches_brute_force(
    spark, monkeypatch, tiny_batches, max_distance, task_size
):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(40) << 12 for _ in range(100)),
    ]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8)))
        )
    fingerprints = list(
        zip(rng.sample(range(1000), len(fingerprints)), map(signed, fingerprints))
    )
    input_df = spark.createDataFrame(fingerprints, "doc_id bigint, fingerprint bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: input_df)
    result_df = simhash.simhash_duplicates(
        input_df, max_distance=max_distance, task_size=task_size
    )
    assert_rows(result_df, brute_force(fingerprints, max_distance))


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_duplicates(table(spark, [])).collect() == []
