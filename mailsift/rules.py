"""Block lists and the text normalization used to match them."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields

# The hiragana letters and iteration marks, and the katakana that correspond to them.
HIRAGANA = "".join(map(chr, [*range(0x3041, 0x3097), 0x309D, 0x309E]))
KATAKANA = "".join(chr(ord(letter) + 0x60) for letter in HIRAGANA)
_TO_KATAKANA = str.maketrans(HIRAGANA, KATAKANA)
_ONLY_KANJI = re.compile(r"[\u4e00-\u9fff]+")

# Default block lists: common resume file formats and keywords that indicate a resume.
DEFAULT_EXTENSIONS = (
    "xlsx",
    "xls",
    "xlsm",
    "xlsb",
    "ods",
    "csv",
    "tsv",
    "numbers",
    "pdf",
    "doc",
    "docx",
    "zip",
    "rar",
    "7z",
)
DEFAULT_KEYWORDS = ("人材情報", "職務経歴書", "候補者")


class InvalidRules(ValueError):
    """Raised when a rule file is not valid YAML or does not match the expected schema."""


@dataclass(frozen=True)
class Normalization:
    """The optional steps of text normalization. Lower-casing always applies."""

    to_half_width: bool = True
    unify_kana: bool = True
    trim_spaces: bool = True

    def apply(self, keyword: str) -> str:
        """Normalize a keyword the same way `functions.text.normalize` normalizes searched text."""
        normalized = (
            unicodedata.normalize("NFKC", keyword) if self.to_half_width else keyword
        )
        lowercased = normalized.translate(
            _TO_KATAKANA if self.unify_kana else {}
        ).lower()
        return " ".join(lowercased.split()) if self.trim_spaces else lowercased


FLAG_NAMES = tuple(flag.name for flag in fields(Normalization))
FULL_NORMALIZATION = Normalization()


@dataclass(frozen=True)
class RuleSet:
    """A normalized set of filter rules. Build one with `of` or `from_yaml`."""

    extensions: tuple[str, ...]
    keywords: tuple[str, ...]
    normalization: Normalization

    @classmethod
    def of(
        cls,
        extensions: Iterable[str] = (),
        keywords: Iterable[str] = (),
        normalization: Normalization = FULL_NORMALIZATION,
    ) -> RuleSet:
        """Normalize and deduplicate entries into a rule set. Earlier keywords take precedence."""
        return cls(
            tuple(sorted({extension.lower() for extension in extensions if extension})),
            tuple(filter(None, dict.fromkeys(map(normalization.apply, keywords)))),
            normalization,
        )

    @property
    def flags_that_matter(self) -> dict[str, bool]:
        """The normalization flags, with steps that cannot affect keyword matches disabled.

        Kana and whitespace normalization are the most expensive steps, and neither changes kanji
        or makes them adjacent.
        """
        flags = asdict(self.normalization)
        if all(map(_ONLY_KANJI.fullmatch, self.keywords)):
            flags.update(unify_kana=False, trim_spaces=False)
        return flags

    @classmethod
    def from_yaml(cls, content: str | None) -> RuleSet:
        """Parse a rule set from YAML text. Raise `InvalidRules` with the reason if invalid."""
        root = _validate_type(_load_yaml(content or ""), dict, "the file")
        flags = _validate_type(root.get("normalization"), dict, "normalization")
        return cls.of(
            _parse_entries(root, "attachments", "blocked_extensions"),
            _parse_entries(root, "keywords", "blocklist"),
            Normalization(
                *(
                    _validate_type(flags.get(name, True), bool, name)
                    for name in FLAG_NAMES
                )
            ),
        )


DEFAULT_RULES = RuleSet.of(DEFAULT_EXTENSIONS, DEFAULT_KEYWORDS)


def _load_yaml(content: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError("reading rule files needs PyYAML") from error
    try:
        return yaml.safe_load(content)
    except Exception as error:
        # YAMLError is not enough: invalid dates, bad tags and deep nesting raise built-in errors.
        raise InvalidRules(f"not YAML: {' '.join(str(error).split())}") from error


def _validate_type(value: object, expected_type: type, name: str):
    """Check the type of `value` and return it, replacing None with the type's empty value."""
    if value is None:
        return expected_type()
    if not isinstance(value, expected_type):
        raise InvalidRules(
            f"{name} must be a {expected_type.__name__}, not {type(value).__name__}"
        )
    return value


def _parse_entries(root: dict, section: str, name: str) -> list[str]:
    entries = _validate_type(
        _validate_type(root.get(section), dict, section).get(name), list, name
    )
    if not all(isinstance(entry, str) for entry in entries):
        raise InvalidRules(f"{name} must hold only strings")
    # YAML escapes can produce surrogates: combine valid pairs and replace lone surrogates.
    return [
        entry.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        for entry in entries
    ]
