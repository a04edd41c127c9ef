"""Hashed word n-grams and skip-grams, used as seeds for near-duplicate matching.

A shape is a bitmask of the word positions in an n-gram, with the first word as the lowest bit. The
hash depends only on the selected words, not on the shape, so a trigram still matches when a word
between its words is substituted, deleted or inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailsift.llm.arrays import sizes_to_offsets, to_byte_buffer
from mailsift.llm.bit_filter import BitFilter
from mailsift.llm.words import ALPHANUMERIC, Words, split_words, word_hashes

PAIR, TRIPLE = 0b11, 0b111
_SKIP_GRAM_SHAPES = (0b1011, 0b10101)
_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Scripts written without spaces, plus the Japanese prolonged sound mark.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー]"
# Typographic and East Asian spaces and punctuation.
_PUNCTUATION = "[\u2000-\u206f\u3000-\u3003\u3008-\u301f・！-／：-＠]"
# All of the characters above have a UTF-8 lead byte of at least this value.
_UTF8_THREE_BYTE_LEAD = 0xE0


def split(texts: pa.Array) -> Words:
    """Tokenize a batch of texts, treating each character of an unspaced script as a word."""
    if to_byte_buffer(texts)[0].max(initial=0) >= _UTF8_THREE_BYTE_LEAD:
        texts = pc.replace_substring_regex(texts, _PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
    return split_words(texts, ALPHANUMERIC)


def count_unspaced(texts: pa.Array) -> np.ndarray:
    """Count the characters from unspaced scripts in each text."""
    return pc.count_substring_regex(texts, _UNSPACED).to_numpy()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order, and each text's offsets into it."""
    words = split(texts)
    return word_hashes(words.vocabulary)[words.codes], words.bounds


def text_shapes(span_length: int, pairs: bool) -> list[int]:
    """Return the shapes to search documents for: trigrams, a full span and optionally bigrams."""
    return sorted({TRIPLE, *_SKIP_GRAM_SHAPES, (1 << span_length) - 1, *[PAIR] * pairs})


def find(
    words: np.ndarray,
    bounds: np.ndarray,
    shapes: Sequence[int],
    hash_filter: BitFilter | None = None,
) -> np.ndarray:
    """Extract n-grams, optionally filtered, as four rows: hash, text index, position and shape."""
    results = [np.empty((4, 0), np.int64)]
    for shape in shapes:
        num_starts = max(len(words) - shape.bit_length() + 1, 0)
        hashes = np.zeros(num_starts, np.int64)
        for offset in _shape_offsets(shape):
            hashes *= _MULTIPLIER
            hashes += words[offset : offset + num_starts]
        starts = (
            np.arange(num_starts)
            if hash_filter is None
            else np.flatnonzero(hash_filter.passes(hashes))
        )
        rows = np.searchsorted(bounds, starts, "right") - 1
        ngrams = np.array(
            [hashes[starts], rows, starts - bounds[rows], np.full(len(starts), shape)]
        )
        results.append(ngrams[:, starts + shape.bit_length() <= bounds[rows + 1]])
    return np.hstack(results)


def extract_item_ngrams(
    items: pa.ListArray, surprisals: pa.ListArray, min_bits: float, span_length: int
) -> list:
    """Extract n-grams from items of hashed words like `find`, with a fifth row that flags seeds.

    An n-gram is a seed if it has at least `min_bits` of surprisal, is in the rarer half of its
    item's n-grams, covers a full span, or belongs to an item shorter than `span_length`.
    """
    sizes = items.value_lengths().to_numpy()
    bounds, surprisals = sizes_to_offsets(sizes), surprisals.flatten().to_numpy()
    shapes = [*text_shapes(span_length, pairs=True), 0b1101]
    ngrams = find(items.flatten().to_numpy(), bounds, shapes)
    hashes, rows, positions, ngram_shapes = ngrams[
        :, (ngrams[3] != PAIR) | (sizes[ngrams[1]] == 2)
    ]

    bits = np.zeros(len(rows))
    for shape in shapes:
        starts = (bounds[rows] + positions)[ngram_shapes == shape]
        bits[ngram_shapes == shape] = sum(
            surprisals[starts + offset] for offset in _shape_offsets(shape)
        )
    is_full_span = ngram_shapes == (1 << span_length) - 1
    order = np.lexsort((-bits, is_full_span, rows))
    rank = np.empty(len(rows))
    rank[order] = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    in_rarer_half = 2 * rank < np.bincount(rows, ~is_full_span)[rows]
    is_seed = (
        (bits >= min_bits) | in_rarer_half | is_full_span | (sizes[rows] < span_length)
    )
    return [hashes, rows, positions.astype(np.int32), ngram_shapes, is_seed]


def _shape_offsets(shape: int) -> list[int]:
    return [offset for offset in range(shape.bit_length()) if shape >> offset & 1]
