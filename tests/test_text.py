"""Tests for normalization, noise removal and HTML conversion on fixed and random inputs."""

import time
from functools import partial
from html import unescape
from html.entities import html5
from itertools import product

import pytest
from pyspark.sql import functions as F

from mailsift.functions import noise
from mailsift.functions.markup import (
    blank_out_tags,
    decode_references,
    flat_text,
    layout_text,
)
from mailsift.functions.text import (
    collapse_space,
    normalize,
    extract_snippet,
    strip,
    words,
)
from mailsift.rules import Normalization
from tests.compare import evaluate
from tests.model import text as model
from tests.sample_tables import Sampler


def test_normalize(spark):
    cases = {
        "ＡＢＣ\u3000１２３": "abc 123",
        "ｶﾞｲﾄﾞ": "ガイド",
        "がいどゝゞゟ": "ガイドヽヾヨリ",
        "㈱①": "(株)1",
        " É\t\r\nB ": "é b",
        "İ ΟΔΟΣ": "İ οδος".lower(),
        "a\u200bb": "a\u200bb",
        None: "",
    }
    assert evaluate(spark, normalize, cases) == cases


@pytest.mark.parametrize("flags", list(product((False, True), repeat=3)))
def test_keyword_normalization_matches_text_normalization(spark, flags):
    texts = [Sampler(seed).text(30) for seed in range(200)]
    expected = {text: Normalization(*flags).apply(text) for text in texts}
    assert evaluate(spark, lambda text: normalize(text, *flags), texts) == expected
    assert (
        evaluate(spark, lambda text: normalize(text, *map(F.lit, flags)), texts)
        == expected
    )


def test_lowercasing_ignores_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, normalize, ["LICENSE 案"]) == {
            "LICENSE 案": "license 案"
        }
    finally:
        locale_class.setDefault(original_locale)


def test_whitespace_handling_matches_python(spark):
    texts = [f"{char}a{char}b{char}" for char in map(chr, range(1, 0x3100))]
    assert evaluate(spark, strip, texts) == {text: text.strip() for text in texts}
    assert evaluate(spark, collapse_space, texts) == {
        t: " ".join(t.split()) for t in texts
    }


def test_words_split_at_unicode_script_boundaries(spark):
    cases = {"通販ｻｲﾄのＣ＋＋開発, 3年": ("通販", "サイト", "の", "c++", "開発", "年")}
    assert evaluate(spark, words, cases) == cases


def test_snippet_counts_code_points(spark):
    cases = {"😀😀😀key😀😀😀key": "😀😀key😀😀", "akey": "akey"}
    assert (
        evaluate(spark, lambda text: extract_snippet(text, F.lit("key"), 2), cases)
        == cases
    )


def test_denoise(spark):
    unchanged = [
        "--\nbody",
        "body\n--",
        "a\n=====\nb",
        "本文\nこのメールは機密情報を含みます",
        "こちらから配信停止",
        "a\r\n\r\n\r\nb",
    ]
    cases = {
        **{text: text for text in unchanged},
        "body\n-- \nsignature": "body",
        "hi\n--------\n案件詳細": "hi",
        "本文\nこのメールは機密情報が含まれている場合があります": "本文",
        "Hi. THIS EMAIL is short.\nKeep it confidential.\nBye": "Hi.",
        "本文\n配信停止はこちら\n末尾": "本文",
        "He unsubscribed today.\nMore": "He",
        "a\n\n\n\u3000> q\nb": "a\n\nb",
        "a\r\n> q\r\nb": "a\r\n\nb",
        "ok\nOn Mon, X wrote:\n> q": "ok",
        "ok\nOn Mon, X wrote:\n> q\nreply": "ok\nOn Mon, X wrote:\n\nreply",
        "ok\non site work\nOn Mon, X wrote:\n> q": "ok",
        "a\n\n\n\nb": "a\n\nb",
        None: "",
    }
    assert evaluate(spark, noise.denoise, cases) == cases


def test_custom_noise_rules_match_markers_literally(spark):
    rule = noise.make_truncation_rule("phone", "[sent from", "(mobile)")
    cases = {
        "hi [Sent from my (MOBILE) x": "hi",
        "hi [sent from mobile": "hi [sent from mobile",
    }
    assert evaluate(spark, partial(noise.denoise, rules=[rule]), cases) == cases


def test_html_converters(spark):
    cases = {
        "<p>a</p><p>b<br/>c</p>": ("a\n\nb\nc", "a b c"),
        '<script>t="</p>"</script>x &amp; y': ("x &amp; y", "x & y"),
        "<b>候</b>補者": ("候補者", "候 補者"),
        "1 < 2 and 3 > 2": ("1  2", "1 < 2 and 3 > 2"),
        'a<br class="x">b': ("ab", "a b"),
        "<a title=it's>x</a> y's": ("x y's", "x y's"),
        "a<!-- > -->b<?pi?>c&am<i>p;": ("a -->bc&amp;", "a b c&am p;"),
        "a<style>b<script>c</script>d": ("abd", "a"),
        "a <b never closed": ("a <b never closed", "a"),
    }
    assert (
        evaluate(spark, lambda html: F.array(layout_text(html), flat_text(html)), cases)
        == cases
    )


def test_every_character_reference_is_decoded_once(spark):
    numeric_refs = "#0; #65 #0000065; #x1F600; #X41 #128; #129; #xD800; #x110000; #99999999999; #; #x;"
    texts = [
        f"a&{name}b"
        for name in [*html5, *numeric_refs.split(), "notit;", "amp;amp;", ""]
    ]
    assert evaluate(spark, decode_references, texts) == {
        text: unescape(text) for text in texts
    }


def test_text_functions_match_reference_model_on_random_input(spark):
    sampler = Sampler(1)
    texts = [sampler.text(14) for _ in range(3000)]
    assert evaluate(spark, noise.denoise, texts) == {
        text: model.clean(text) for text in texts
    }
    pages = [sampler.html() for _ in range(1000)]
    assert evaluate(spark, flat_text, pages) == {
        page: model.flatten(page) for page in pages
    }
    fragments = "< > <script <STYLE </script> </style> <br / </p a \n".split(" ")
    pages = ["".join(sampler.choices(fragments, k=12)) for _ in range(3000)]
    assert evaluate(spark, layout_text, pages) == {
        page: model.lay_out(page) for page in pages
    }
    assert evaluate(spark, blank_out_tags, pages) == {
        p: model.blank_tags(p) for p in pages
    }


@pytest.mark.parametrize(
    "function", [noise.denoise, flat_text, layout_text, blank_out_tags]
)
def test_adversarial_input_takes_linear_time(spark, function):
    # Synthetic input to trigger regex backtracking: repeated prefixes that never complete a match.
    prefixes = [
        "このメールは機密",
        "this email ",
        "\n ",
        "\nOn  wrote: x",
        "\n-- x",
        "<",
        "<a b='",
    ]
    prefixes += ["<!--", "&a", "<style>", "<script", "<style></script>"]
    start_time = time.monotonic()
    evaluate(
        spark,
        lambda text: F.length(function(text)),
        [prefix * 100_000 for prefix in prefixes],
    )
    assert time.monotonic() - start_time < 20
