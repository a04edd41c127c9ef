"""Remove signatures, legal footers, quoted replies and extra blank lines from mail text.

The text is untrusted input, so every pattern runs in linear time: each marker is matched at its
first occurrence, with no backtracking to try later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import SPACE, SPACE_IN_LINE, null_to_empty, strip


@dataclass(frozen=True)
class NoiseRule:
    """A named Java regex and its replacement string."""

    name: str
    pattern: str
    replacement: str = ""

    def __call__(self, text: Column) -> Column:
        return F.regexp_replace(text, self.pattern, self.replacement)


def make_truncation_rule(
    name: str, start_marker: str, *later_markers: str, ending: str = ""
) -> NoiseRule:
    """Build a rule that truncates the text at `start_marker` if `later_markers` follow in order.

    Matching is case-insensitive. `ending` is a regex that must also match at the very end of the text.
    """
    # Java scans text much faster if the start of the pattern is case-sensitive.
    start_pattern = rf"\Q{start_marker}\E(?iu)"
    if start_marker.lower() != start_marker.upper():
        start_pattern = rf"[\Q{start_marker[0].lower()}{start_marker[0].upper()}\E](?iu)\Q{start_marker[1:]}\E"
    later_pattern = "".join(rf"(?>.*?\Q{marker}\E)" for marker in later_markers)
    preserve_pattern = rf"(?<=(\Q{start_marker}\E))(.*)"
    return NoiseRule(
        name,
        rf"(?s){start_pattern}(?:{later_pattern}.*{ending}\z|{preserve_pattern})",
        "$1$2",
    )


SIGNATURE = NoiseRule("signature", rf"(?s)\n-{{2,}}+{SPACE_IN_LINE}*+\n.*")
RULER = NoiseRule("ruler", r"(?s)\n===.*")

# The phrases that mark confidentiality and unsubscribe footers in Japanese and English.
DISCLAIMER_JA = make_truncation_rule(
    "disclaimer_ja", "このメールは", "機密", "含まれている"
)
DISCLAIMER_EN = make_truncation_rule("disclaimer_en", "This email", "confidential")
UNSUBSCRIBE_JA = make_truncation_rule("unsubscribe_ja", "配信停止", "こちら")
UNSUBSCRIBE_EN = make_truncation_rule("unsubscribe_en", "unsubscribe")
FOOTERS = (DISCLAIMER_JA, DISCLAIMER_EN, UNSUBSCRIBE_JA, UNSUBSCRIBE_EN)

# The second alternative preserves whitespace not followed by '>', so it is scanned only once.
QUOTED_LINES = NoiseRule("quoted_lines", rf"(?md)^(?:{SPACE}*+>.*|({SPACE}++))", "$1")
REPLY_HEADER = make_truncation_rule("reply_header", "\nOn ", ending=f" wrote:{SPACE}*+")
BLANK_LINES = NoiseRule("blank_lines", r"\n\n\n+", "\n\n")

# RULER is excluded because offers often surround their key details with lines of equals signs.
DEFAULT_NOISE_RULES = (SIGNATURE, *FOOTERS, QUOTED_LINES, REPLY_HEADER, BLANK_LINES)


def denoise(
    text: Column | str, rules: Sequence[NoiseRule] = DEFAULT_NOISE_RULES
) -> Column:
    """Apply each rule once, in order, then strip surrounding whitespace. Null becomes ''."""
    text = null_to_empty(text)
    for rule in rules:
        text = rule(text)
    return strip(text)


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR to LF, the only line ending that the noise rules recognize."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def count_quoted_lines(text: Column | str) -> Column:
    """Count the lines whose first non-whitespace character is '>'."""
    return F.regexp_count(null_to_empty(text), F.lit(rf"(?md)^{SPACE_IN_LINE}*+>"))
