from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm.crf import forward_backward, word_features
from mailsift.llm.language import fit_language_model
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    index_by_id,
    rows_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
    words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(400)
    ]
    rows += [
        rows[0],
        (500, None, "xx"),
        (501, "12", "en"),
        (502, "th", None),
        (None, "th", "yy"),
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), sample_size=300)


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 3, 4, 4, 9, 12, 12])
    potentials = rng.random((12, 3))
    transitions = rng.random((3, 3))
    forward, backward, scales = forward_backward(potentials, transitions, bounds)
    for start, stop in zip(bounds, bounds[1:]):
        positions = np.arange(start, stop)
        sums = np.zeros((12, 3))
        for labels in map(list, product(range(3), repeat=stop - start)):
            transition_weight = transitions[labels[:-1], labels[1:]].prod()
            sums[positions, labels] += (
                potentials[positions, labels].prod() * transition_weight
            )
        assert sums[positions] / scales[positions].prod() == pytest.approx(
            (forward * backward)[positions]
        )


def test_identifies_language_of_short_unseen_documents(spark, model):
    assert list(model.languages) == LANGUAGES
    rows = [
        (n, generate_text(8, n, LANGUAGES[n % 4]).title()) for n in range(1000, 1200)
    ]
    actual = (
        model.identify(table(spark, rows))
        .filter("score > 0.7")
        .select("doc_id", "lang")
    )
    assert_rows(actual, [(n, LANGUAGES[n % 4]) for n, _ in rows])


def test_code_switched_text_is_segmented_by_language(spark, model):
    parts = {
        "ru": generate_text(10, 1, "ru"),
        "fr": f"éeaux {generate_text(28, 1, 'fr')} çèque",
    }
    parts["de"] = f"ükeit {generate_text(9, 1, 'de')}"
    text = ". ".join(parts.values())
    actual = index_by_id(
        model.identify(table(spark, [(0, "é" * 9), (1, text)], partitions=1))
    )[1]
    segments = [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in actual["segments"]
    ]
    assert segments == list(parts.items())
    assert actual["lang"] == "fr" and actual["score"] == pytest.approx(0.6, abs=0.03)


def test_ambiguous_word_is_labelled_from_context(spark, model):
    rows = [
        (n, f"{generate_text(5, 1, lang)} er {generate_text(5, 2, lang)}")
        for n, lang in enumerate(["de", "en"])
    ]
    actual = model.identify(table(spark, rows)).select("doc_id", "segments.lang")
    assert_rows(actual, [(0, ["de"]), (1, ["en"])])


def test_language_and_score_match_brute_force(spark, model):
    tokens = [*words(2, 0, "en"), "er", *words(2, 0, "de")]
    scores = np.zeros((len(tokens), len(LANGUAGES)))
    for i, word in enumerate(tokens):
        for _, features in word_features(pa.array([word]), model.chain.lexicons):
            scores[i] += model.chain.weights[:, features].sum(axis=1)
    lang_weights = np.zeros(len(LANGUAGES))
    for labels in map(list, product(range(len(LANGUAGES)), repeat=len(tokens))):
        transition_score = model.chain.transitions[labels[:-1], labels[1:]].sum()
        np.add.at(
            lang_weights,
            labels,
            np.exp(scores[range(len(tokens)), labels].sum() + transition_score),
        )
    actual = model.identify(table(spark, [(1, " ".join(tokens))])).first()
    assert actual.lang == LANGUAGES[lang_weights.argmax()]
    assert actual.score == pytest.approx(
        lang_weights.max() / lang_weights.sum(), rel=1e-4
    )


def test_learns_from_signal_at_end_of_long_documents(spark):
    suffix_langs = {n: LANGUAGES[2 + n % 2] for n in range(8)}
    rows = [
        (n, f"{generate_text(20_000, n // 2)} {generate_text(200, n, lang)}", lang)
        for n, lang in suffix_langs.items()
    ]
    test_df = table(
        spark,
        [(n, generate_text(30, -n - 1, lang)) for n, lang in suffix_langs.items()],
    )
    actual = fit_language_model(table(spark, rows, LABELLED_SCHEMA)).identify(test_df)
    assert_rows(actual.select("doc_id", "lang"), suffix_langs.items())


def test_out_of_distribution_text_has_low_familiarity(spark, model):
    # The last text is synthetic keyboard gibberish.
    unknown_texts = [
        "今日は雨なので、家で本を読みます。",
        "Σήμερα βρέχει πολύ",
        "asdf qwrtp zxcvb jklm",
    ]
    rows = [
        *enumerate(unknown_texts),
        *((9, generate_text(20, 9, lang).upper()) for lang in ("en", "ru")),
    ]
    actual = model.identify(table(spark, rows))
    assert actual.filter(
        "if(doc_id < 9, familiarity > 0.2, familiarity < 0.9)"
    ).isEmpty()


def test_handles_edge_case_rows(spark, model):
    mostly_french_text = (
        f"{generate_text(3000, 0, 'de')} {generate_text(4000, 0, 'fr')}"
    )
    rows = [*make_edge_case_documents(), (1, "123 — 😀 ½"), (2, mostly_french_text)]
    actual = model.identify(table(spark, rows)).toArrow()
    assert len(actual) == len(rows_with_ids(rows))
    for doc_id, text in rows_with_ids(rows):
        _, lang, score, segments, familiarity = index_by_id(actual)[doc_id].values()
        if any(map(str.isalpha, text)):
            assert lang in LANGUAGES and 0.25 <= score <= 1 and segments
        else:
            assert (lang, score, segments, familiarity) == ("und", 0, [], 0)
    assert index_by_id(actual)[2]["lang"] == "fr"
    assert_rows(model.identify(table(spark, [(1, None)])), [(1, "und", 0, [], 0)])
    assert model.identify(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([(1, "a", None), (2, "", "en")], ("und", 0)),
        ([(1, "a", "en")], ("en", 1)),
    ],
)
def test_fits_with_zero_or_one_language(spark, rows, expected):
    actual = fit_language_model(table(spark, rows, LABELLED_SCHEMA)).identify(
        table(spark, [(1, "word")])
    )
    assert_rows(actual.select("lang", "score"), [expected])
