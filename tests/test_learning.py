"""Test models on held-out data and synthetic patterns, and matching against brute-force scoring."""

import random
import re
from datetime import date
from statistics import mean

import pytest

from mailsift.learning import classifier
from mailsift.learning.matching import find_top_offers
from mailsift.operators import skew
from tests.compare import assert_rows, collect_rows
from tests.model.data import key
from tests.model.mail import outcome
from tests.model.results import arrival_day
from tests.sample_tables import office_datetime, make_df, make_message, text_node
from tests.shuffles import shuffled

RECENT = date(2025, 10, 1)


@pytest.mark.parametrize("taught", [[], ["offer"]])
def test_classifier_handles_few_labels_without_test_label_leakage(spark, taught):
    rows = [
        make_message(0, "案件"),
        make_message(1, "案件", arrived=office_datetime(2025, 10, 1)),
        (*make_message(2)[:5], None, None, False, None),
    ]

    def train_and_predict(test_label):
        labels = [
            (uid, "INBOX", uid, None, office_datetime(2025, 10, 2), label)
            for uid, label in [*enumerate(taught), (1, test_label)]
        ]
        input_dfs = make_df(spark, "messages", rows), make_df(
            spark, "review_labels", labels
        )
        examples_df = classifier.labeled_examples(*input_dfs, RECENT)
        predictions_df = classifier.predict(classifier.train(examples_df), examples_df)
        return sorted(
            collect_rows(predictions_df.select("uid", "predicted", "confidence"))
        )

    predictions = train_and_predict("other")
    assert predictions == train_and_predict("candidate")
    assert len(predictions) == 3 and all(None not in row for row in predictions)


# Synthetic job offers and candidate profiles.
LISTING_MESSAGES = [
    make_message(
        1,
        "■案件名：通販ｻｲﾄの改修\r\n■必須：Ｊａｖａの実務５年以上\r\n■歓迎：Go、リーダー経験\r\n"
        "■場所：港町（週2日）\r\n■期間：11月から\r\n■単価：72.5万円前後\r\n■氏名：A.B",
    ),
    make_message(
        2,
        " ",
        text_node(
            "<p>氏名：C.D</p><div>得意：Ja<b>va</b> 7年、&#x3057;ぇる 1年</div>"
            "経歴：通販サイトの保守<br>最寄：港町<br>希望単価：80万円",
            "text/html",
        ),
    ),
    make_message(
        3,
        "We need 2 people for a stock planner.\nMust have: C++, 4+ years.\n"
        "Budget: 650,000 yen a month.",
    ),
    make_message(
        4,
        "E.F has 12 years of C++ and last built a stock planner.\nFree now; asking 700,000 yen.",
    ),
    make_message(5, "Thanks.\n> 案件名：通販サイトの改修\n> 必須：Java"),
    make_message(6),
    make_message(
        7,
        "See below.",
        text_node(None, "message/rfc822"),
        "氏名：G.H\n希望単価：50万円",
    ),
    make_message(
        8,
        "",
        text_node(None, "message/rfc822"),
        "必須：Go",
        "得意：SQL 3年\n希望単価：60万円",
    ),
    make_message(
        9,
        "氏名：I.J\n得意：Go 1年\n希望単価：50万円\n\n氏名：K.L\n得意：SQL\n希望単価：55万円",
    ),
    make_message(10, "", subject="【要員】会計知識・帳票設計／港町／101万円"),
    make_message(11, "", subject="Contract: SQL for a stock planner, 2 years"),
    make_message(12, "Thanks.", subject="Re: 【案件】Java／港町／90万円"),
]


LISTINGS_SCHEMA = """mailbox string, uid bigint, item int, skills array<struct<skill:string,years:int>>,
    welcome array<string>, rate bigint, domain string, area string, month int"""


def test_match_score_scales_with_fraction_of_requirements_met(spark):
    def make_listing(uid, skills, rate):
        return "m", uid, 1, list(skills.items()), [], rate, None, None, None

    offer = make_listing(0, {"java": 3, "go": 3, "sql": 3}, 60)
    candidates = [
        make_listing(1, {"java": 5, "go": 3, "sql": 9}, 60),
        make_listing(2, {"java": 5, "go": 1, "sql": 1}, 80),
        make_listing(3, {"java": 5}, 50),
        make_listing(4, {"java": 5, "go": 3, "sql": 9}, None),
        make_listing(5, {"cobol": 30}, 60),
    ]
    matches_df = find_top_offers(
        make_df(spark, LISTINGS_SCHEMA, candidates),
        make_df(spark, LISTINGS_SCHEMA, [offer]),
    )
    expected_scores = [
        40 + 15 + 20,
        40 + 5 + 10,
        round(40 / 3 + 5 + 20, 6),
        40 + 15,
        None,
    ]
    assert_rows(
        matches_df.select("candidate_uid", "score"), enumerate(expected_scores, 1)
    )


def pair_score(candidate, offer):
    skills, required = (dict(sorted(listing[3])) for listing in (candidate, offer))
    preferred = set(offer[4]) - set(required)
    if not set(skills) & {*required, *preferred}:
        return None
    skill_score = sum(
        40 + 15 * (skills[s] >= years) for s, years in required.items() if s in skills
    )
    skill_score = skill_score / (len(required) or 1) + 5 * len(
        preferred & set(skills)
    ) / (len(preferred) or 1)
    attribute_score = sum(
        weight
        for weight, a, b in zip((8, 8, 4), candidate[6:], offer[6:])
        if a and a == b
    )
    rate_ratio = offer[5] / candidate[5] if offer[5] and candidate[5] else 0
    return round(
        skill_score + attribute_score + 20 * min(1, max(0, 2 * rate_ratio - 1)), 6
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_top_offers_match_brute_force_scoring(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_listing(uid):
        skills = [
            (rng.choice("aaaaabbcdef"), rng.randrange(3))
            for _ in range(rng.randrange(5))
        ]
        rate = rng.choice([None, 0, 40, 60, 80, 120])
        attributes = (
            rng.choice(values)
            for values in (["x", "y", None], ["p", None], [9, 10, None])
        )
        return (
            "m",
            uid,
            1,
            skills,
            rng.sample("abcg", rng.randrange(3)),
            rate,
            *attributes,
        )

    candidates = [make_listing(n) for n in range(150)]
    offers = [make_listing(n) for n in range(200, 1200)]
    expected = []
    for candidate in candidates:
        scored = ((pair_score(candidate, offer), offer) for offer in offers)
        ranked = sorted(
            (-s, 1 if o[5] is None else -o[5], o[1]) for s, o in scored if s is not None
        )
        top_matches = [(n, uid, -s) for n, (s, _, uid) in enumerate(ranked[:3], 1)] or [
            (None,) * 3
        ]
        expected += [(candidate[1], *match) for match in top_matches]
    matches_df = find_top_offers(
        make_df(spark, LISTINGS_SCHEMA, candidates),
        make_df(spark, LISTINGS_SCHEMA, offers),
    )
    assert_rows(
        matches_df.select("candidate_uid", "position", "offer_uid", "score"), expected
    )


def brute_force_best_matches(candidates, offers):
    for candidate in candidates:
        scored = ((pair_score(candidate, offer), offer) for offer in offers)
        ranked = sorted((-s, -o[5], o[1]) for s, o in scored if s is not None)
        yield from (
            (candidate[1], n, uid, -s) for n, (s, _, uid) in enumerate(ranked[:3], 1)
        )


@pytest.mark.parametrize("welcome", ["a", "abcdefgh"])
def test_partial_matches_do_not_shuffle_all_candidate_offer_pairs(spark, welcome):
    def make_listing(uid, skills, preferred, rate):
        return (
            "m",
            uid,
            1,
            [(s, uid % 3) for s in skills],
            list(preferred),
            rate,
            None,
            None,
            None,
        )

    candidates = [
        make_listing(n, "z" if n < 90 else welcome, "", 50) for n in range(200)
    ]
    offers = [make_listing(n, "z", welcome, 50 + n % 7) for n in range(1000, 1180)]
    with shuffled(spark) as shuffle_metrics:
        matches_df = find_top_offers(
            make_df(spark, LISTINGS_SCHEMA, candidates),
            make_df(spark, LISTINGS_SCHEMA, offers),
        )
        matches_df = matches_df.select(
            "candidate_uid", "position", "offer_uid", "score"
        )
        assert_rows(matches_df, brute_force_best_matches(candidates, offers))
    assert max(shuffle_metrics.rows) < 20 * len(candidates)


OFFERS_SCHEMA = "mailbox string, uid bigint, subject string, work string, free_text string, skills string"
