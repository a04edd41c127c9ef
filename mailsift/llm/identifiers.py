"""Detect direct identifiers in text: email and IP addresses, card and phone numbers, and secrets.

Each kind is matched left to right without overlaps, and matches that fail validation are discarded
for that kind. All patterns run in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains a match for this pattern, so non-matching texts can be skipped.
IDENTIFIER_PREFILTER = r"@|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){13}|\+[0-9]"

# Names of config keys that hold credentials, and prefixes of well-known key formats.
_SECRET_NAMES = "token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk_live_|xox[abpr]-|eyJ"
# Each pattern's only capture group is the secret. Unquoted values must contain a digit.
_SECRETS = [
    rf"""(?i:{_SECRET_NAMES})["']? *+[:=] *+["']([^\s"']{{8,}}+)["']""",
    rf"(?i:(?:{_SECRET_NAMES}) *+[:=] *+|bearer )(?=[A-Za-z_./+-]*+[0-9])([\w./+-]{{8,}}+=*+)",
    rf"\b((?:{_KEY_PREFIXES})[\w-]{{16,}}+(?:\.[\w-]{{8,}}+)*+)",
    r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{16,}+)",
]
SECRET_PREFILTER = (
    rf"""(?i:(?:{_SECRET_NAMES})["']? *[:=]|bearer )|{_KEY_PREFIXES}|PRIVATE KEY-"""
)


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalized value) for each identifier in the text."""
    for start, end in _find_emails(text):
        yield "email", start, end, text[start:end].lower()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        if 10 <= len(digits := _extract_digits(match[0])) <= 15:
            yield "phone", *match.span(), digits


def find_adjacent_numbers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Like `find_identifiers`, for `numbers` that fail validation because they are adjacent.

    A phone number followed by a card number matches as one number that is too long for either kind.
    """
    for match in (*_PHONE.finditer(text), *_CARD.finditer(text)):
        parts = match[0].split(" ")
        if len(parts) > 1 and any(any(find_identifiers(part)) for part in parts):
            yield "numbers", *match.span(), _extract_digits(match[0])


def find_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, value) for each password, token or key in the text."""
    matches = (
        match for pattern in _SECRETS for match in re.finditer(pattern, text, re.ASCII)
    )
    for start, end in sorted({match.span(1) for match in matches}):
        yield "secret", start, end, text[start:end]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(number: str) -> str:
    return "".join(filter(str.isdigit, number))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
