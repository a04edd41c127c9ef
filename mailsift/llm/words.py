"""Vectorised word tokenization for batches of text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from mailsift.llm.arrays import to_binary_array, to_byte_buffer

# The seed used by Spark's `xxhash64`.
HASH_SEED = 42


def _build_alphabet_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes allowed in a word. Each alphabet includes all non-ASCII characters.
NON_SPACE = _build_alphabet_mask(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = _build_alphabet_mask(rb"[0-9a-z\x80-\xff]")
LETTERS = _build_alphabet_mask(rb"[a-z\x80-\xff]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch, in text order.

    Word `i` is `vocabulary[codes[i]]` and spans bytes `starts[i]` to `ends[i]` of the batch.
    Text `t` contains the words from `bounds[t]` to `bounds[t + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of bytes in `alphabet`."""
    data, offsets = to_byte_buffer(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowercased.translate(alphabet), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    boundaries = np.full(2 * len(starts) + 1, len(data), np.int32)
    boundaries[:-1:2], boundaries[1::2] = starts, ends
    words_and_gaps = to_binary_array(np.frombuffer(lowercased, np.uint8), boundaries)
    encoded = words_and_gaps.take(
        np.arange(0, len(boundaries) - 1, 2)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    codes = encoded.indices.to_numpy()
    return Words(vocabulary, codes, np.searchsorted(starts, offsets), starts, ends)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word, matching Spark's `xxhash64`."""
    word_bytes = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, word_bytes, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(word_bytes)).view(np.int64)


def document_frequencies(
    doc_idx: np.ndarray, codes: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count the distinct documents containing each code below `vocab_size`."""
    pairs = np.sort(doc_idx * vocab_size + codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % max(vocab_size, 1), minlength=vocab_size
    )
