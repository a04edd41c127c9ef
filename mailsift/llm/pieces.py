r"""Vectorised pre-tokenization: split a batch of texts into the words that byte-level BPE encodes.

The words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The matches cover the text without gaps, and each word boundary depends only on nearby characters.
All boundaries can therefore be computed at once, which is many times faster than regex matching.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from mailsift.llm.arrays import to_binary_array, to_byte_buffer

_MARK, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"\p{L}+",
    _NUMBER: r"\p{N}+",
    _SPACE: r"\p{White_Space}+",
}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The first code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class PreTokenizer:
    """Splits texts using precomputed character classes, so all tasks share one Unicode version."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _MARK, np.uint8)
        code_points = np.arange(len(self._kinds), dtype="<u4").tobytes()
        all_chars = code_points.decode("utf-32-le", "surrogatepass")
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order as a binary array, and each text's offsets into that array."""
        data, offsets = to_byte_buffer(texts)
        char_classes = self._kind_of_each_byte(data)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        is_word_start = ~is_interior
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. A plain space joins that word.
        is_whitespace = char_classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & is_interior[1:-1]
        )
        is_word_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        for _ in range(2):
            last_whitespace -= data[last_whitespace] >> 6 == 0b10
        is_word_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, byte in enumerate(suffix, 1):
                positions = positions[is_interior[positions + step]]
                positions = positions[data[positions + step] == byte]
            is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
                False,
                True,
            )

        word_offsets = np.flatnonzero(is_word_start)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_lengths = 1 + np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points, "right"
        )
        char_classes[non_ascii] = np.repeat(self._kinds[code_points], byte_lengths)
        return char_classes
