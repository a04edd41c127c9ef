"""Byte-level BPE tokenization that backtracks instead of applying merges one by one.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that BPE would encode the pair's bytes as the same two tokens (Berglund and van der Merwe,
2023). The encoder therefore takes the longest token found by an Aho-Corasick automaton, checks it
against the previous token, and backtracks to shorter tokens when needed. Failed positions are
never retried, so the running time is linear in the length of the text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer
from mailsift.llm.frames import map_texts, select_texts

# BPE merges only within pre-tokens: contractions, words, numbers, punctuation and whitespace.
_SPACE = r"\t-\r\x85\p{Z}"
PRETOKENIZE_PATTERN = (
    rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

_BYTES = 256
_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(_BYTES)])
# In UTF-8, non-ASCII whitespace starts with one of these lead bytes.
_MAY_START_SPACE = _ASCII_SPACE | np.isin(np.arange(_BYTES), [0xC2, 0xE1, 0xE2, 0xE3])
_WORD_MEMORY = 88 << 20
_PAIR_MEMORY = 48 << 20
_ENTRY_BYTES = 128
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens ordered by rank: the 256 bytes, then one token per merge of two earlier `parts`.

    `ids` maps each rank to its token id, and `special` maps each special token to its id.
    """

    tokens: list[bytes]
    parts: list[tuple[int, int]]
    ids: list[int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE vocabulary in the JSON format of the `tokenizers` library."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_supported
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is no plain byte-level BPE")

        # The file stores printable bytes as is and maps the rest to code points starting at 256.
        unprintable = [
            byte for byte in range(_BYTES) if byte == 32 or not chr(byte).isprintable()
        ]
        token_strings = [
            chr(_BYTES + unprintable.index(b) if b in unprintable else b)
            for b in range(_BYTES)
        ]
        ranks = {token: rank for rank, token in enumerate(token_strings)}
        tokens = [bytes([byte]) for byte in range(_BYTES)]
        parts = [(byte, byte) for byte in range(_BYTES)]
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            parts.append((ranks[left], ranks[right]))
            tokens.append(tokens[ranks[left]] + tokens[ranks[right]])
            if ranks.setdefault(left + right, len(token_strings)) != len(token_strings):
                raise ValueError(f"{path} has two merges for the token {left + right}")
            token_strings.append(left + right)
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        return cls(
            tokens, parts, [model["vocab"][token] for token in token_strings], special
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids), without a shuffle.

    Texts are never truncated, regardless of length.

    Special tokens in the text are encoded as such, and none are added. Null and empty texts produce
    no ids. Duplicate rows are kept, rows with a null id are dropped, extra columns are ignored, and
    an empty input produces an empty result.
    """
    encoder = _broadcast_encoder(documents, vocabulary)
    return map_texts(
        select_texts(documents),
        lambda batch: [batch["doc_id"], encoder(batch)],
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, ids, text) using a token offset table.

    A null `ids` array decodes to an empty string. Null and unknown elements are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Every row is decoded, and extra columns are ignored.
    """
    table = _OffsetTable(vocabulary)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("text", table.decode_all(batch["ids"]))
            for batch in batches
        )

    df = encoded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return df.mapInArrow(decode_batches, f"{_ENCODED_SCHEMA}, text string")


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single pass, using one Python worker per task instead of two."""
    encoder = _broadcast_encoder(documents, vocabulary)
    table = _OffsetTable(vocabulary)

    def encode_and_decode(batch: pa.RecordBatch) -> list:
        ids = encoder(batch)
        return [batch["doc_id"], ids, table.decode_all(ids)]

    return map_texts(
        select_texts(documents), encode_and_decode, f"{_ENCODED_SCHEMA}, text string"
    )


class _OffsetTable:
    """Concatenated token bytes with offsets by token id. The last entry is for unknown ids."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_id = dict(zip(vocabulary.ids, vocabulary.tokens))
        tokens_by_id.update(
            (token_id, token.encode()) for token, token_id in vocabulary.special.items()
        )
        token_bytes = [
            tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 2)
        ]
        self._data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = sizes_to_offsets(np.array(list(map(len, token_bytes))))

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = to_binary_array(self._data, self._offsets)
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), len(tokens) - 1
        )
        data, offsets = to_byte_buffer(tokens.take(ids))
        texts = to_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _broadcast_encoder(documents: DataFrame, vocabulary: Vocabulary) -> Callable:
    tables = documents.sparkSession.sparkContext.broadcast(
        _build_encoding_tables(vocabulary)
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.ListArray:
        # Workers keep broadcast values between tasks, so the encoder's caches are reused too.
        if "encoder" not in tables.value:
            tables.value["encoder"] = _Encoder(**tables.value)
        return tables.value["encoder"].encode_all(batch["text"])

    return encode_batch


def _compatible(
    parts: list, merges: dict, left: int, right: int, rank_limit: int
) -> bool:
    """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

    Repeatedly undoes the later of the two merges at the boundary until only bytes remain. At each
    step, the boundary pair must not merge earlier than the merge that was just undone.
    """
    while merges.get((left, right), rank_limit) >= rank_limit:
        if left < _BYTES and right < _BYTES:
            return True
        if left > right:
            rank_limit, left = left, parts[left][1]
        else:
            rank_limit, right = right + 1, parts[right][0]
    return False


def _build_encoding_tables(vocabulary: Vocabulary) -> dict:
    """Build the `_Encoder` arguments. Tokens BPE can never produce are excluded from the search."""
    tokens = vocabulary.tokens
    parts = vocabulary.parts
    merges = {}
    reachable = {token: rank for rank, token in enumerate(tokens[:_BYTES])}
    for rank, pair in enumerate(parts[_BYTES:], _BYTES):
        if all(tokens[part] in reachable for part in pair) and _compatible(
            parts, merges, *pair, rank
        ):
            merges[pair] = reachable[tokens[rank]] = rank

    # On reversed input, the longest match ending at a byte is the longest token starting there.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    prefix_ranks = [-1] * len(tokens)
    for token, rank in reachable.items():
        automaton.add_word(token[::-1].decode("latin-1"), rank)
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        prefix_ranks[rank] = next(
            (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
        )
    automaton.make_automaton()
    return {
        "automaton": automaton,
        "shorter": prefix_ranks,
        "sizes": list(map(len, tokens)),
        "parts": parts,
        "merges": merges,
        "ids": [token_id.to_bytes(4, "little") for token_id in vocabulary.ids],
        "special": {
            token: token_id.to_bytes(4, "little")
            for token, token_id in vocabulary.special.items()
        },
    }


class _BoundedCache(dict):
    """A memoization cache that is cleared when its estimated size exceeds `capacity` bytes."""

    def __init__(
        self, function: Callable, capacity: int, size_of: Callable = lambda _: 0
    ):
        self._function = function
        self._capacity = capacity
        self._size_of = size_of
        self._used = 0

    def __missing__(self, key):
        if self._used > self._capacity:
            self.clear()
            self._used = 0
        self[key] = value = self._function(key)
        self._used += _ENTRY_BYTES + self._size_of(key)
        return value


class _Encoder:
    """Encodes batches of texts as token ids."""

    def __init__(self, special, **tables):
        special_patterns = map(regex.escape, sorted(special, key=len, reverse=True))
        self._find_special = regex.compile(
            ("|".join(special_patterns) or "(?!)").encode()
        ).finditer
        encode_word = _BacktrackingEncoder(special=special, **tables).encode_word
        self._words = _BoundedCache(
            encode_word, _WORD_MEMORY, lambda word: 3 * len(word)
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts. Each distinct word is encoded once or read from the cache."""
        data, row_offsets = to_byte_buffer(texts)
        word_offsets = self._word_bounds(data, row_offsets)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            list(map(self._words.__getitem__, distinct_words)), pa.binary()
        )
        ids, id_offsets = to_byte_buffer(packed_ids.take(words.indices))
        row_offsets = id_offsets[np.searchsorted(word_offsets, row_offsets)] // 4
        return pa.ListArray.from_arrays(row_offsets.astype(np.int32), ids.view("<i4"))

    def _word_bounds(self, data: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Find guaranteed pre-token boundaries, so the spans between them encode independently.

        These fall at the end of a run of ASCII letters and at the last whitespace character before
        non-whitespace. That character joins the next pre-token if it is a space, and forms its own
        pre-token otherwise.
        """
        raw_bytes = data.tobytes()
        text_spans = zip(row_offsets.tolist(), row_offsets[1:].tolist())
        special = [
            match.span()
            for span in text_spans
            for match in self._find_special(raw_bytes, *span)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[row_offsets] = is_boundary[np.array(special, np.int64)] = True

        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        is_last_space = (
            _ASCII_SPACE[data[spaces]]
            & ~_MAY_START_SPACE[data[spaces + 1]]
            & ~is_boundary[spaces + 1]
        )
        is_boundary[spaces[is_last_space]] = is_boundary[
            spaces[is_last_space & (data[spaces] != ord(" "))] + 1
        ] = True
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for start, end in special:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)


class _BacktrackingEncoder:
    """Encodes words as packed ids. `shorter` holds each token's longest proper prefix token, or -1.

    A full pair compatibility table would have billions of entries, so it is populated lazily.
    """

    def __init__(self, automaton, shorter, sizes, parts, merges, ids, special):
        self._automaton = automaton
        self._shorter = shorter
        self._sizes = sizes
        self._ids = ids
        self._special = special
        self._pieces = regex.compile(PRETOKENIZE_PATTERN).findall
        vocab_size = len(parts)
        self._compatible = _BoundedCache(
            lambda pair_key: _compatible(
                parts, merges, *divmod(pair_key, vocab_size), vocab_size
            ),
            _PAIR_MEMORY,
        )

    def encode_word(self, word: str) -> bytes:
        return self._special.get(word) or b"".join(
            map(self._encode_piece, self._pieces(word))
        )

    def _encode_piece(self, pretoken: str) -> bytes:
        reversed_text = pretoken.encode()[::-1].decode("latin-1")
        longest_matches = dict(reversed(list(self._automaton.iter(reversed_text))))
        prefix_ranks = self._shorter
        sizes = self._sizes
        compatible = self._compatible
        tokens = []
        failed_positions = set()
        remaining = len(reversed_text)
        vocab_size = len(sizes)
        token = longest_matches[remaining - 1]
        while remaining:
            if token < 0:
                failed_positions.add(remaining)
                token = tokens.pop()
                remaining += sizes[token]
                token = prefix_ranks[token]
            elif remaining - sizes[token] in failed_positions:
                token = prefix_ranks[token]
            elif tokens and not compatible[tokens[-1] * vocab_size + token]:
                token = prefix_ranks[token]
            else:
                tokens.append(token)
                remaining -= sizes[token]
                token = longest_matches.get(remaining - 1)
        return b"".join([self._ids[token] for token in tokens])
