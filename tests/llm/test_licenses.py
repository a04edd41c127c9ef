import math
import random
import re
from collections import Counter

import pytest

from mailsift.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from mailsift.llm.licenses import scan_licenses
from tests.compare import assert_rows
from tests.llm.corpus import (
    index_by_id,
    rows_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
)


def spelled(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force_matches(words, template, idf):
    """Return (start, score) for each template match, scoring every offset without an index."""
    template_words = spelled(template.text)
    max_shift = len(template_words) // 6 if template.key_phrases else 0
    shifts = range(-max_shift, max_shift + 1)
    phrases = [
        (
            phrase,
            next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            ),
        )
        for phrase in map(spelled, template.key_phrases or [template.text])
    ]

    def matches_at(phrase, position, shifts):
        positions = (position + shift for shift in shifts)
        return any(i >= 0 and words[i : i + len(phrase)] == phrase for i in positions)

    def weighted_coverage(start, shifts):
        matched = (
            word
            for i, word in enumerate(template_words)
            if matches_at([word], start + i, shifts)
        )
        return round(sum(map(idf, matched)) / sum(map(idf, template_words)), 9)

    candidates = [
        (-weighted_coverage(start, shifts), -weighted_coverage(start, [0]), start)
        for start in range(-len(template_words), len(words) + max_shift)
        if all(matches_at(phrase, start + offset, shifts) for phrase, offset in phrases)
        and not any(
            matches_at([excluded], start + len(template_words), [0])
            for excluded in spelled(template.not_before)
        )
    ]
    best_matches = {}
    for neg_score, _, start in sorted(candidates):
        if -neg_score >= 0.75 and all(
            abs(start - other) > 2 * max_shift for other in best_matches
        ):
            best_matches[start] = -neg_score
    return [(max(start, 0), score) for start, score in best_matches.items()]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def perturb(template):
        edits = (
            [[word], [], ["other"], [word, "the"]] for word in template.text.split()
        )
        return " ".join(
            word for options in edits for word in rng.choices(options, [30, 1, 1, 1])[0]
        )

    rows = [
        (n, " ".join(map(perturb, [template, rng.choice(LICENSE_NOTICES)])))
        for n, template in enumerate(LICENSE_NOTICES * 4)
    ]
    doc_freq = Counter(word for _, text in rows for word in set(spelled(text)))

    def idf(word):
        return 1 + math.log((len(rows) + 1) / (doc_freq[word] + 1))

    expected = {
        (doc_id, template_id, start): score
        for doc_id, text in rows
        for template_id, template in enumerate(LICENSE_NOTICES)
        for start, score in brute_force_matches(spelled(text), template, idf)
    }
    actual = {
        (row.doc_id, match.template, match.start): match.score
        for row in scan_licenses(table(spark, rows), LICENSE_NOTICES).collect()
        for match in row.matches
    }
    assert sum(score < 1 for score in expected.values()) > 20
    assert actual == pytest.approx(expected)


def test_license_name_is_not_confused_with_its_prefix(spark):
    labels = {
        "CC BY-NC": "cc-by-nc",
        "ND is not part of the document before. CC BY-NC 4.0": "cc-by-nc",
        "CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "cc-by-nc-sa": "cc-by-nc-sa",
        "a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": "cc-by-nc-nd",
        "// SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: MIT-0": "mit-0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
    }
    actual = scan_licenses(table(spark, enumerate(labels)), LICENSE_NOTICES)
    expected = [(n, [label]) for n, label in enumerate(labels.values())]
    assert_rows(actual.select("doc_id", "matches.label"), expected)


def test_finds_all_name_mentions_within_document_boundaries(spark):
    rng = random.Random(0)
    parts = (
        "GNU general public|license|License.|apache|MIT|cc|CC-BY|by|é|licenseé|gnu|\n"
    )
    rows = [
        (n, " ".join(rng.choices(parts.split("|"), k=rng.randrange(30))))
        for n in range(200)
    ]
    rows += [*make_edge_case_documents(), (500, "cc by " * 20_000)]
    expected = []
    for doc_id, text in rows_with_ids(rows):
        words = spelled(text)
        matches = [
            (template_id, template.label, start, 1.0)
            for start in range(len(words))
            for template_id, template in enumerate(LICENSE_NAMES)
            if words[start : start + len(spelled(template.text))]
            == spelled(template.text)
        ]
        expected.append((doc_id, len(words), matches))
    assert_rows(scan_licenses(table(spark, rows), LICENSE_NAMES), expected)


def test_each_notice_matches_once_at_its_start_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)} {notice.text} {generate_text(9, -n)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    actual = index_by_id(scan_licenses(table(spark, rows), LICENSE_NOTICES))
    for n, template in enumerate(LICENSE_NOTICES):
        assert {match["label"] for match in actual[n]["matches"]} == {template.label}
        template_matches = [
            (m["start"], m["score"]) for m in actual[n]["matches"] if m["template"] == n
        ]
        assert template_matches == [(n, 1.0)]


def test_fuzzy_match_allows_edits_only_outside_key_phrases(spark):
    notice = next(
        template.text for template in LICENSE_NOTICES if template.label == "mit"
    )
    texts = [
        notice.replace("any person", "each and every person").replace("files", "pages"),
        notice.removeprefix("Permission is "),
        notice.replace("free of charge", "at a charge"),
        " ".join(reversed(notice.split())) + " free of charge without restriction",
        f"free of charge {generate_text(20, 0)} without restriction",
    ]
    actual = index_by_id(scan_licenses(table(spark, enumerate(texts))))
    for matched_id in (0, 1):
        (match,) = actual[matched_id]["matches"]
        assert (
            match["label"] == "mit"
            and 0.75 <= match["score"] < 1
            and match["start"] <= 2
        )
    assert not any(actual[unmatched_id]["matches"] for unmatched_id in (2, 3, 4))


def test_words_are_weighted_by_inverse_document_frequency(spark):
    template = Template("own", "grant common rare", ("grant",))
    rows = [
        (0, "grant common x"),
        (1, "grant x rare"),
        *((n, "common") for n in range(2, 99)),
    ]
    actual = scan_licenses(table(spark, rows), [template]).filter("size(matches) > 0")
    assert_rows(actual.select("doc_id"), [(1,)])


def test_key_phrase_missing_from_template_raises(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(table(spark, []), [Template("own", "some text", ("other",))])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).collect() == []
