"""Tests for filter rules and triage verdicts."""

from pathlib import Path

import pytest

from mailsift.operators.rule_table import RuleTable
from mailsift.operators.triage import judge
from mailsift.reports.cover import greedy_cover
from mailsift.rules import DEFAULT_RULES, InvalidRules, Normalization, RuleSet
from mailsift.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.model import results
from tests.sample_tables import file_node, make_df, make_message, text_node


def collect_verdicts(spark, rows, rules=DEFAULT_RULES):
    verdicts_df = judge(make_df(spark, "messages", rows), rules)
    return collect_rows(verdicts_df.orderBy("uid").select("outcome", "detail"))


def test_attachments_take_precedence_over_keywords_and_list_order_breaks_ties(spark):
    rows = [
        make_message(1, file_node("CV.PDF"), subject="候補者"),
        make_message(2, file_node("b.xlsx", disposition="inline"), file_node("a.zip")),
        make_message(3, "候補者の職務経歴書"),
        make_message(4, "> 人材情報"),
    ]
    assert collect_verdicts(spark, rows) == [
        ("attachment", "CV.PDF"),
        ("attachment", "b.xlsx"),
        ("keyword", "職務経歴書"),
        ("keyword", "人材情報"),
    ]


def test_content_outside_rule_scope_passes(spark):
    rows = [
        make_message(1, file_node("x.pdf", "image/png"), file_node("x.png")),
        make_message(2, file_node("pdf"), file_node("a."), file_node("a.zip.txt")),
        make_message(
            3, "offer", text_node("候補者", disposition="attachment"), sender="候補者"
        ),
        make_message(4, "", text_node("候補者", "text/html")),
    ]
    rules = RuleSet.of(["pdf", "png", "zip", ""], ["候補者", "", " "])
    assert collect_verdicts(spark, rows, rules) == [("pass", None)] * 4
    assert collect_verdicts(
        spark, [make_message(1, file_node("a.pdf"), "候補者")], RuleSet.of()
    ) == [("pass", None)]


def test_keyword_can_span_subject_and_body(spark):
    rules = RuleSet.of(keywords=["SKILL SHEET"])
    assert collect_verdicts(
        spark, [make_message(1, "Ｓheet", subject="Skill ")], rules
    ) == [("keyword", "skill sheet")]


def test_example_rule_file_matches_default_rules():
    example_path = Path(__file__).parents[1] / "examples" / "rules.yml"
    assert RuleSet.from_yaml(example_path.read_text("utf-8")) == DEFAULT_RULES


def test_missing_flag_is_enabled_and_null_flag_is_disabled():
    rules = RuleSet.from_yaml(
        "normalization:\n  unify_kana:\nkeywords:\n  blocklist: [がＡ, がa]"
    )
    assert rules == RuleSet((), ("がa",), Normalization(unify_kana=False))


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("a: [", "not YAML"),
        ("[" * 5000, "not YAML"),
        ("false", "the file must be a dict"),
        ("keywords: {blocklist: x}", "blocklist must be a list"),
        ("attachments: {blocked_extensions: [no]}", "only strings"),
        ("normalization: {trim_spaces: 1}", "trim_spaces must be a bool"),
    ],
    ids=lambda value: value[:20],
)
def test_invalid_rule_files_raise_descriptive_errors(content, reason):
    with pytest.raises(InvalidRules, match=reason):
        RuleSet.from_yaml(content)


def test_join_fallback_for_large_rule_table_finds_same_hits(spark, odd):
    messages_df, rules_df = (
        read_table(spark, odd.folder, name) for name in ("messages", "filter_rules")
    )
    broadcast_df, joined_df = (
        RuleTable(
            rules_df, "current", "proposed", shipped_characters=max_chars
        ).with_hits(messages_df)
        for max_chars in (10_000, 0)
    )
    columns = ["mailbox", "uid", "hits"]
    assert_rows(
        joined_df.select(*columns),
        collect_rows(broadcast_df.select(*columns).distinct()),
    )


def test_distributed_greedy_cover_matches_reference_model(spark, odd, monkeypatch):
    messages_df = read_table(spark, odd.folder, "messages")
    rules = RuleTable(read_table(spark, odd.folder, "filter_rules"), "current")
    original_collect = type(messages_df).collect

    def collect_unless_hit_sets(df):
        assert "rules" not in df.columns
        return original_collect(df)

    monkeypatch.setattr(type(messages_df), "collect", collect_unless_hit_sets)
    assert_rows(greedy_cover(messages_df, rules), results.keyword_cover(odd))
    assert greedy_cover(messages_df.limit(0), rules).collect() == []
