import math

import numpy as np
import pytest
import zstandard

from mailsift.llm.quality import fit_quality_model
from tests.llm.corpus import (
    index_by_id,
    rows_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id):
    """Generate document text, corrupting every fourth document in one of two ways."""
    if doc_id % 4:
        return generate_text(80, doc_id)
    return ("$$$ " if doc_id % 8 else " | ").join(words(80, doc_id)).upper()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(400)
    ] + make_edge_case_documents()
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    labels += [
        (1, 1),
        (2, 0),
        (3, None),
        (5, 7),
        (None, 1),
        (777, 0),
        (9000, 0),
        (9001, 1),
        (-7, 1),
    ]
    return fit_quality_model(
        table(spark, rows), table(spark, labels, LABELS_SCHEMA), sample_size=300
    )


def test_classifies_unseen_documents_with_calibrated_scores(spark, model):
    actual = index_by_id(
        model.score(
            table(spark, [(n, make_document_text(n)) for n in range(1000, 1200)])
        )
    )
    assert all(
        (row["score"] >= 0.5) == (doc_id % 4 > 0) for doc_id, row in actual.items()
    )
    assert np.mean([row["score"] for row in actual.values()]) == pytest.approx(
        0.75, abs=0.03
    )


def test_margin_uses_full_text_for_edge_case_rows(spark, model):
    def compressed_size(dictionary, data):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        return sum(
            len(compress(data[offset : offset + 512]))
            for offset in range(0, len(data), 512)
        )

    actual = model.score(table(spark, make_edge_case_documents())).toArrow()
    assert len(actual) == len(rows_with_ids(make_edge_case_documents()))
    for doc_id, text in rows_with_ids(make_edge_case_documents()):
        bad_size, good_size = (
            compressed_size(dictionary, text.encode())
            for dictionary in (model.bad_dictionary, model.good_dictionary)
        )
        assert index_by_id(actual)[doc_id]["margin"] == (bad_size - good_size) / (
            bad_size + good_size or 1
        )
        log_ratio = math.log(
            (1 + (bad_size + good_size) / 2) / (1 + len(text.encode()))
        )
        log_odds = np.dot(
            model.calibration,
            [(bad_size - good_size) / (bad_size + good_size or 1), log_ratio, 1],
        )
        assert index_by_id(actual)[doc_id]["score"] == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        )
    assert index_by_id(actual)[9000]["margin"] == 0


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0), (1, 0), (2, 1), (3, 1)], 0.5)],
)
def test_score_falls_back_to_class_prior_without_signal(spark, labels, share):
    documents = table(spark, [(n, None) for n in range(4)])
    scores = fit_quality_model(documents, table(spark, labels, LABELS_SCHEMA)).score(
        documents
    )
    assert [row.score for row in scores.collect()] == pytest.approx([share] * 4)


def test_learns_from_signal_at_end_of_long_documents(spark):
    suffixes = {n: generate_text(300, n, "fr" if n % 2 else "ru") for n in range(60)}
    rows = [(n, f"{generate_text(3000, n // 2)} {suffixes[n]}") for n in range(40)]
    model = fit_quality_model(
        table(spark, rows), table(spark, [(n, n % 2) for n in suffixes], LABELS_SCHEMA)
    )
    actual = index_by_id(
        model.score(table(spark, [(n, suffixes[n]) for n in range(40, 60)]))
    )
    assert all((row["margin"] > 0) == n % 2 for n, row in actual.items())


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        fit_quality_model(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        .score(empty_df)
        .collect()
        == []
    )
