"""Test built-in queries on the sample corpus against reference implementations or held-out rows."""

import os
import re
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mailsift.llm import queries
from mailsift.llm.license_templates import LICENSE_NAMES
from mailsift.llm.tables import TOKENIZER_FILE, load_corpus_ranks
from tests.compare import assert_rows
from tests.llm import test_byte_bpe, test_embedding_dedup, test_repeats, test_simhash
from tests.llm.corpus import index_by_id
from tests.llm.test_katz import ReferenceKatz
from tests.llm.test_licenses import spelled


@pytest.fixture(scope="module")
def folder(sample_dir):
    return str(sample_dir)


@pytest.fixture(scope="module")
def texts(folder):
    return {n: row["text"] for n, row in read(folder, "documents").items()}


def read(folder, table_name):
    return index_by_id(pq.read_table(f"{folder}/{table_name}.parquet"))


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_embedding_near_duplicates(spark, folder):
    rows = [tuple(row.values()) for row in read(folder, "embeddings").values()]
    expected = test_embedding_dedup.brute_force(rows)
    assert_rows(queries.embedding_near_duplicates(spark, folder), expected)


def test_license_scan(spark, folder, texts):
    actual = index_by_id(queries.license_scan(spark, folder))
    names = {template.label: spelled(template.text) for template in LICENSE_NAMES}
    for doc_id, text in texts.items():
        words = spelled(text)
        mentions = {
            offset: label
            for offset in range(len(words))
            for label, name in names.items()
            if words[offset : offset + len(name)] == name
        }
        *base_fields, labels, score = actual[doc_id].values()
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert base_fields == [
            doc_id,
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(sorted({*mentions.values()})),
        ]
        assert {*mentions.values()} <= {*labels.split(",")} and (score > 0) == bool(
            labels
        )
        assert ("apache-2.0" in labels) == ("Apache License, Version 2.0" in text)


def test_quality_scores(spark, folder):
    actual = index_by_id(queries.quality_scores(spark, folder))
    labels = read(folder, "labels")
    assert all(row["held_out"] == (assign_fold(n, 3) == 1) for n, row in actual.items())
    for quality in (0, 1):
        held_out_ids = [
            n
            for n, row in labels.items()
            if row["quality"] == quality and assign_fold(n, 3) == 1
        ]
        assert np.mean([actual[n]["predicted"] == quality for n in held_out_ids]) >= 0.9


def test_language_model_scores(spark, folder, texts):
    reference = ReferenceKatz(
        [text for n, text in texts.items() if assign_fold(n, 5) != 1], 2
    )
    actual = index_by_id(
        queries.language_model_scores(spark, folder).drop("perplexity")
    )
    for doc_id, text in texts.items():
        expected = reference.row(doc_id, text) | {
            "held_out": assign_fold(doc_id, 5) == 1
        }
        expected["base_score"] = expected.pop("unigram_score")
        assert actual[doc_id] == pytest.approx(expected, rel=1e-9)


def test_simhash_near_duplicates(spark, folder, texts):
    groups = test_simhash.brute_force(
        [(n, test_simhash.fingerprint(t)) for n, t in texts.items()]
    )
    expected = [
        (n, f"{fingerprint % 2**64:016x}", *rest) for n, fingerprint, *rest in groups
    ]
    assert_rows(queries.simhash_near_duplicates(spark, folder), expected)


def test_bpe_round_trip(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )
    encoded = {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(texts[n]))
        for n, ids in encoded.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, folder), expected)


def test_byte_bpe_round_trip(spark, folder, texts):
    encoded = map(
        test_byte_bpe.make_tiktoken_encoding(load_corpus_ranks()).encode_ordinary,
        texts.values(),
    )
    expected = [
        (n, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(texts[n]))
        for n, ids in zip(texts, encoded)
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, folder), expected)


def test_benchmark_contamination(spark, folder, texts):
    benchmark_items = [
        b" ".join(spelled(row["text"])) for row in read(folder, "benchmark").values()
    ]
    normalized = {n: b" ".join(spelled(text)) for n, text in texts.items()}
    expected = [
        (n, any(item in text for item in benchmark_items))
        for n, text in normalized.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    actual = queries.benchmark_contamination(spark, folder)
    assert_rows(actual.select("doc_id", "contaminated"), expected)


def test_language_predictions(spark, folder):
    actual = index_by_id(queries.language_predictions(spark, folder))
    documents = read(folder, "documents")
    assert all(actual[n]["held_out"] == (assign_fold(n, 4) == 2) for n in documents)
    is_correct = [
        actual[n]["lang_pred"] == row["lang"]
        for n, row in documents.items()
        if assign_fold(n, 4) == 2
    ]
    assert np.mean(is_correct) >= 0.98


def test_repeated_passage_removal(spark, folder, texts):
    expected = [
        (n, size, size - len(deduplicated), len(spans), digest(deduplicated))
        for n, size, spans, deduplicated in test_repeats.brute_force(texts.items(), 100)
    ]
    assert_rows(queries.repeated_passage_removal(spark, folder), expected)
