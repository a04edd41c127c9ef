"""Reports on keyword match locations, missed matches and suggested keywords."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.functions.bodies import matching_body
from mailsift.functions.noise import denoise
from mailsift.functions.text import (
    collapse_space,
    find_substrings,
    lower_case,
    nfkc,
    normalize,
    count_occurrences,
    null_to_empty,
    build_search_text,
    extract_snippet,
    string_array,
    to_katakana,
)
from mailsift.operators.labels import CANDIDATE, OFFER, latest_labels
from mailsift.operators.triage import KEYWORD, blocked_file, judge, filter_passing
from mailsift.rules import DEFAULT_RULES, FLAG_NAMES, Normalization, RuleSet
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages

SNIPPET_MARGIN = 20

ALL_NORMALIZATIONS = [
    Normalization(*flags) for flags in product((False, True), repeat=3)
]


def hit_locations(messages: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Return the match location, occurrence count and context snippet for each keyword rejection.

    The location 'noise' means the keyword appears only in a quote, signature or footer.
    """
    flags = asdict(rules.normalization)
    rejected = judge(messages, rules).filter(F.col("outcome") == KEYWORD)
    rejected = rejected.withColumns(
        {"keyword": rejected.detail, "body": matching_body()}
    )
    rejected = rejected.withColumn(
        "text", build_search_text("subject", "body", **flags)
    )
    location = (
        F.when(normalize("subject", **flags).contains(rejected.keyword), "subject")
        .when(normalize(denoise("body"), **flags).contains(rejected.keyword), "body")
        .otherwise("noise")
    )
    return select_distinct_messages(
        rejected,
        "keyword",
        location=location,
        occurrences=count_occurrences(rejected.text, rejected.keyword),
        snippet=extract_snippet(rejected.text, rejected.keyword, SNIPPET_MARGIN),
    )


def missed_keywords(messages: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Return one row per passing message and missed keyword, with flags for how it was found.

    `when_joined`: split by spaces or markup. `in_any_node`: in text that the rules skip, such as
    an attachment, a comment or the HTML alternative of a plain body. `in_filename`: in a filename.
    """
    flags = asdict(rules.normalization)
    keywords = string_array(rules.keywords)

    def find_keywords(texts: Column, preprocess) -> Column:
        matches = F.flatten(
            F.transform(texts, lambda text: find_substrings(preprocess(text), keywords))
        )
        return F.coalesce(matches, string_array([]))

    def normalize_text(text: Column) -> Column:
        return normalize(text, **rules.flags_that_matter)

    def normalize_and_remove_spaces(text: Column) -> Column:
        return F.regexp_replace(normalize(text, **flags), r"[ \u200b]", "")

    match_columns = {
        "when_joined": find_keywords(
            F.array("subject", matching_body()), normalize_and_remove_spaces
        ),
        "in_any_node": find_keywords(F.col("nodes.text"), normalize_text),
        "in_filename": find_keywords(F.col("nodes.filename"), normalize_text),
    }
    match_flags = (
        F.array_contains(name, F.col("keyword")).alias(name) for name in match_columns
    )
    return (
        filter_passing(messages, rules)
        .withColumns(match_columns)
        .withColumn("keyword", F.explode(F.concat(*match_columns)))
        .select(*MESSAGE_KEY, "keyword", *match_flags)
        .distinct()
    )


def gain_by_normalization(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count matching messages per keyword and flag combination, and the gain over all flags off."""

    def build_variants(text: Column) -> Column:
        """Normalize the text with each of `ALL_NORMALIZATIONS`, computing shared steps once."""

        def expand_variants(step, variants: Column) -> Column:
            return F.flatten(
                F.transform(variants, lambda variant: F.array(variant, step(variant)))
            )

        variants = expand_variants(
            to_katakana, expand_variants(nfkc, F.array(null_to_empty(text)))
        )
        return expand_variants(collapse_space, F.transform(variants, lower_case))

    def match_keywords(variants: Column) -> Column:
        keyword_variants = F.array(
            *(string_array(map(norm.apply, keywords)) for norm in ALL_NORMALIZATIONS)
        )
        matches = F.zip_with(
            variants,
            keyword_variants,
            lambda text, terms: F.transform(terms, lambda term: text.contains(term)),
        )
        return F.flatten(matches)

    text_variants = F.zip_with(
        build_variants(messages.subject),
        build_variants(matching_body()),
        lambda s, b: F.concat_ws(" ", s, b),
    )
    counts = (
        select_distinct_messages(messages, hits=let(text_variants, match_keywords))
        .select(F.posexplode("hits").alias("case", "hit"))
        .groupBy("case")
        .agg(F.count_if("hit").alias("hits"))
    )
    cases = [
        {"case": case_id, "keyword": keyword, **asdict(normalization)}
        for case_id, (normalization, keyword) in enumerate(
            product(ALL_NORMALIZATIONS, keywords)
        )
    ]
    baseline_hits = F.first("hits").over(Window.partitionBy("keyword").orderBy("case"))
    return (
        messages.sparkSession.createDataFrame(pa.Table.from_pylist(cases))
        .join(counts, "case", "left")
        .fillna({"hits": 0})
        .select(
            "keyword",
            *FLAG_NAMES,
            "hits",
            (F.col("hits") - baseline_hits).alias("gain"),
        )
    )


def suggest_keywords(
    messages: DataFrame,
    review_labels: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    ngram_size: int = 4,
    top_k: int = 50,
) -> DataFrame:
    """Return the top letter n-grams in passing mail, ranked by candidate hits minus offer hits."""
    search_text = build_search_text("subject", "body", **asdict(rules.normalization))
    labels = latest_labels(review_labels).filter(F.col("label").isin(CANDIDATE, OFFER))
    ngrams = F.regexp_extract_all("text", F.lit(rf"(?=(\p{{L}}{{{ngram_size}}}))."), 1)
    sort_keys = ["loss", "lost", "term"]
    unblocked = messages.filter(blocked_file(rules).isNull())
    bodies = unblocked.select(*MESSAGE_KEY, "subject", matching_body().alias("body"))
    # Normalize only labeled messages, once for both the keyword check and n-gram extraction.
    keywords = string_array(rules.keywords)
    passing_text = let(
        search_text,
        lambda text: F.when(F.size(find_substrings(text, keywords)) == 0, text),
    )
    top_terms = (
        select_distinct_messages(
            bodies.join(labels, MESSAGE_KEY), "label", text=passing_text
        )
        .select("label", F.explode(F.array_distinct(ngrams)).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if(F.col("label") == CANDIDATE).alias("caught"),
            F.count_if(F.col("label") == OFFER).alias("lost"),
        )
        .withColumn("loss", F.expr("lost - caught"))
        .filter("loss < 0")
        .orderBy(*sort_keys)
        .limit(top_k)
    )
    return (
        top_terms.agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys, "caught"))).alias("ranked")
        )
        .select(F.posexplode("ranked").alias("place", "leader"))
        .select(
            (F.col("place") + 1).alias("position"),
            "leader.term",
            "leader.caught",
            "leader.lost",
            (-F.col("leader.loss")).alias("gain"),
        )
    )
