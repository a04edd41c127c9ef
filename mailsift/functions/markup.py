"""Convert HTML to text: a single line for matching, or formatted text for reading."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.functions.noise import BLANK_LINES
from mailsift.functions.text import (
    REPLACEMENT_CHARACTER,
    SPACE,
    collapse_space,
    null_to_empty,
    strip,
)

# Unclosed markup matches to the end of the text, which keeps the scan linear.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_HIDDEN_ELEMENT = (
    rf"(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\z)"
)
_TAG = rf"/?[a-z]{_ATTRIBUTES}>?"
_DECLARATION = r"[/!?][^>]*+>?"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_HIDDEN_ELEMENT}|{_TAG}|{_DECLARATION})"

# Legacy entity names need no semicolon, so longer names that start with one are tried first. The
# pattern and the map are both searched in order, and the short legacy names are the most common.
_LEGACY_ENTITY_NAMES = tuple(name for name in html5 if not name.endswith(";"))
_PRIORITY_ENTITY_NAMES = sorted(
    (name for name in html5 if name.startswith(_LEGACY_ENTITY_NAMES)),
    key=lambda name: (name in _LEGACY_ENTITY_NAMES, len(name)),
)
_NUMERIC_REFERENCE = r"#[0-9]++;?|#[xX]\p{XDigit}++;?"
_TEXT_OR_REFERENCE = rf"[^&]++|&(?:{_NUMERIC_REFERENCE}|{'|'.join(_PRIORITY_ENTITY_NAMES)}|\p{{Alnum}}++;)?"
_NAMED_REFERENCES = json.dumps(
    {f"&{name}": html5[name] for name in [*_PRIORITY_ENTITY_NAMES, *html5]}
)

# HTML interprets numeric references 128-159 as Windows-1252.
_C1_CONTROLS = bytes(range(128, 160)).decode("latin-1")
_WINDOWS_1252 = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def flat_text(html: Column | str) -> Column:
    """Return the visible text on one line. Markup separates words, and entities are decoded."""
    return collapse_space(
        decode_references(F.regexp_replace(null_to_empty(html), _MARKUP, " "))
    )


def layout_text(html: Column | str) -> Column:
    """Return the text with line and paragraph breaks preserved. Entities are not decoded."""
    text = _strip_scripts_and_styles(null_to_empty(html))
    text = F.regexp_replace(text, rf"<[bB][rR]{SPACE}*+/?>", "\n")
    text = F.regexp_replace(text, rf"</[pP]{SPACE}*+>", "\n\n")
    # The capture group preserves an unclosed tail in one match, avoiding a rescan at each '<'.
    text = F.regexp_replace(text, r"<[^>]*+>|(<[^>]*+)", "$1")
    return strip(BLANK_LINES(text))


def _strip_scripts_and_styles(html: Column) -> Column:
    """Remove closed script and style blocks from left to right, leaving unclosed ones unchanged.

    After an unclosed block, no later block with the same tag can be closed, so only the other tag
    is matched from there on. Otherwise each opening tag would rescan all the remaining text.
    """
    block_patterns = {tag: rf"{tag}[^>]*+>.*?</{tag}>" for tag in ("script", "style")}
    block_or_tail_pattern = (
        rf"<(?siu)(?:{'|'.join(block_patterns.values())}|((?:script|style).*))"
    )
    unclosed = F.array_remove(
        F.regexp_extract_all(html, F.lit(block_or_tail_pattern), 1), ""
    )
    tail = null_to_empty(F.concat(F.lit("<"), F.get(unclosed, 0)))
    for tag, pattern in block_patterns.items():
        tail = F.regexp_replace(tail, rf"(?siu)<{pattern}|(<{tag}.*)", "$1")
    return F.concat(F.regexp_replace(html, block_or_tail_pattern, ""), tail)


def extract_visible_text(html: Column | str) -> Column:
    """Return the text as rendered: block tags start new lines, and other markup never splits words."""
    with_line_breaks = F.regexp_replace(
        null_to_empty(html), r"(?i)<(?=/?(?:br|p|div|tr|li|h[1-6])\b)", "\n<"
    )
    return decode_references(F.regexp_replace(with_line_breaks, _MARKUP, ""))


def blank_out_tags(html: Column | str) -> Column:
    """Replace each tag with a space and change nothing else: the cheapest way to extract words."""
    html = null_to_empty(html)
    # No tag ends after the last '>', so that part is not searched.
    tail = F.substring_index(html, ">", -1)
    head = F.left(html, F.length(html) - F.length(tail))
    return F.concat(F.regexp_replace(head, r"<[^>]++>", " "), tail)


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references in a single pass, following HTML5 rules."""

    def decode_token(token: Column, entity_map: Column) -> Column:
        return (
            F.when(~token.startswith("&") | (token == "&"), token)
            .when(
                token.startswith("&#"),
                let(_parse_code_point(token), _decode_code_point),
            )
            .otherwise(F.coalesce(F.try_element_at(entity_map, token), token))
        )

    tokens = F.regexp_extract_all(text, F.lit(_TEXT_OR_REFERENCE), 0)
    return let(
        F.from_json(F.lit(_NAMED_REFERENCES), "map<string,string>"),
        lambda entity_map: F.array_join(
            F.transform(tokens, lambda token: decode_token(token, entity_map)), ""
        ),
    )


def _parse_code_point(reference: Column) -> Column:
    """Parse a numeric reference's code point, returning null if it is zero or has too many digits."""
    digits = F.regexp_extract(reference, r"\A&#[xX]?0*+(\p{XDigit}{1,7});?\z", 1)
    decimal_digits = F.when(reference.rlike("[xX]"), F.conv(digits, 16, 10)).otherwise(
        digits
    )
    return decimal_digits.try_cast("int")


def _decode_code_point(code: Column) -> Column:
    is_valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    character = F.translate(F.format_string("%c", code), _C1_CONTROLS, _WINDOWS_1252)
    return F.when(is_valid, character).otherwise(REPLACEMENT_CHARACTER)
