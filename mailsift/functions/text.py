"""Text normalization, tokenization and keyword search for Japanese and Western text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.rules import HIRAGANA, KATAKANA

# Whitespace is Unicode White_Space plus U+001C-U+001F, which is broader than Java's \s or `trim`.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
SPACE_IN_LINE = SPACE.replace(r"\n", "")

REPLACEMENT_CHARACTER = "\ufffd"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def string_array(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def extract(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group, or null if it is empty or the pattern does not match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Null becomes ''."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization using Spark's bundled ICU library. Null becomes ''.

    Spark cannot push predicates past a `reflect` call, so filter rows before normalizing them.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.reflect(normalizer, F.lit("compose"), null_to_empty(text), F.lit(True))


def to_katakana(text: Column | str) -> Column:
    """Convert hiragana to katakana. Null becomes ''."""
    # `translate` costs far more per character than the regex check, and Western text can skip it.
    return let(
        null_to_empty(text),
        lambda t: F.when(
            t.rlike("[ぁ-ゞ]"), F.translate(t, HIRAGANA, KATAKANA)
        ).otherwise(t),
    )


def lower_case(text: Column | str) -> Column:
    """Apply full Unicode lowercasing. Plain `lower` uses the JVM locale (I becomes ı in Turkish)."""
    return F.lower(F.collate(text, "UNICODE")).cast("binary").cast("string")


def collapse_space(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the ends. Null becomes ''."""
    whitespace_pattern = f"{SPACE}(?:{SPACE}++|(?<! ))"
    return F.trim(F.regexp_replace(null_to_empty(text), whitespace_pattern, " "))


def normalize(
    text: Column | str,
    to_half_width: bool | Column = True,
    unify_kana: bool | Column = True,
    trim_spaces: bool | Column = True,
) -> Column:
    """Apply NFKC, convert hiragana to katakana, lowercase and collapse whitespace, in that order.

    Null becomes ''. Pass a column as a flag to enable that step per row.
    """
    text = _apply_if(to_half_width, nfkc, null_to_empty(text))
    text = _apply_if(unify_kana, to_katakana, text)
    return _apply_if(trim_spaces, collapse_space, lower_case(text))


def _apply_if(
    condition: bool | Column, transform: Callable[[Column], Column], text: Column
) -> Column:
    if isinstance(condition, Column):
        return let(text, lambda t: F.when(condition, transform(t)).otherwise(t))
    return transform(text) if condition else text


def build_search_text(
    subject: Column | str, body: Column | str, **flags: bool | Column
) -> Column:
    """Concatenate the normalized subject and body, separated by a space, for keyword search."""
    return F.concat(normalize(subject, **flags), F.lit(" "), normalize(body, **flags))


def words(text: Column | str) -> Column:
    """Tokenize text into words. Japanese has no spaces, so it is split at script boundaries."""
    word_pattern = r"[\x{3400}-\x{9fff}]++|[ァ-ヺー]++|[ぁ-ゞ]++|\p{Ll}[\p{Ll}+#]*+"
    return F.regexp_extract_all(lower_case(nfkc(text)), F.lit(word_pattern), 0)


def find_substrings(text: Column, keywords: Column) -> Column:
    """Return the elements of `keywords` that are literal substrings of the text, in array order."""
    return let(text, lambda t: F.filter(keywords, lambda keyword: t.contains(keyword)))


def count_occurrences(text: Column, keyword: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty keyword, scanning left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, keyword))
    return (removed_bytes / F.octet_length(keyword)).cast("int")


def extract_snippet(text: Column, keyword: Column, context_chars: int) -> Column:
    """Extract the keyword's first occurrence with up to `context_chars` characters on each side."""
    match_pos = F.instr(text, keyword)
    start = F.greatest(match_pos - context_chars, F.lit(1))
    return F.substring(
        text, start, match_pos + F.length(keyword) + context_chars - start
    )
