"""Rank-based byte-level BPE, implemented with Spark higher-order functions.

A word is encoded by looking up its substrings in a literal rank map, sorting the matching merges by
rank, and folding them over the word's bytes. During the fold each token is one character, so a
merge is a plain `replace`, which processes occurrences from left to right as BPE does.

The fold is expensive, so it runs on distinct words only. The most frequent words in the corpus, up
to a size limit, are encoded once and broadcast. Every other word is encoded once per chunk that
contains it. No text is shuffled, and Python only handles pre-tokenization and cache lookups.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import build_struct_lists
from mailsift.llm.counting import count_in_texts
from mailsift.llm.frames import (
    arrow_schema,
    map_texts,
    stored,
    stored_briefly,
    select_texts,
)
from mailsift.llm.pieces import PreTokenizer
from mailsift.llm.words import word_hashes

BROADCAST_BYTES = 64 << 20

# During the fold, a byte's code point is its value; a longer token's is this offset plus its rank.
_FIRST_SYMBOL = 0x10000
_MAX_RANKS = 0x100000
# Spark map lookups are linear scans, so the rank map is bucketed into small maps by key hash.
_KEYS_PER_MAP = 3
# The maximum token length is looked up by the hash of a prefix of this many bytes.
_PREFIX_BYTES = 4
_CHUNK_BYTES = 2 << 20
_CHUNK_SCHEMA = """unknown array<binary>,
    texts array<struct<doc_id: bigint, parts: array<struct<ids: array<int>, unknown: int>>>>"""


@dataclass(frozen=True)
class Ranks:
    """The rank of each token, which is also its id, and the two `parts` that merge into it."""

    of_token: Mapping[bytes, int]
    parts: Mapping[bytes, tuple[bytes, bytes]]

    @classmethod
    def from_file(cls, path: str | Path) -> Ranks:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Ranks:
        """Build from token ranks. Raises `ValueError` unless they form a valid byte-level BPE."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if len({rank for rank in ranks.values() if 0 <= rank < _MAX_RANKS}) < len(
            ranks
        ):
            raise ValueError(
                f"ranks must differ and lie between 0 and {_MAX_RANKS - 1}"
            )
        return cls(
            ranks,
            {token: _last_merge(token, ranks) for token in ranks if len(token) > 1},
        )


def encode(
    documents: DataFrame, ranks: Ranks, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids), without special tokens.

    `broadcast_bytes` limits the size of the broadcast cache of frequent words and does not affect
    the result. Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD.
    Texts and words are never truncated; the time to encode a word is proportional to its length
    times the number of distinct tokens in it. Merges of equal rank are applied left to right.
    Duplicate rows are each encoded, rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    split = PreTokenizer()
    sc = documents.sparkSession.sparkContext
    word_cache = sc.broadcast(
        _encode_frequent_words(texts, split, ranks, broadcast_bytes)
    )
    chunks = map_texts(
        texts, partial(_look_up_words, split, word_cache), _CHUNK_SCHEMA, _CHUNK_BYTES
    )

    def resolve_ids(part: Column) -> Column:
        return F.when(part.unknown < 0, part.ids).otherwise(
            F.col("folded")[part.unknown]
        )

    def encode_uncached(tables: Column) -> Column:
        return F.transform("unknown", lambda word: _encode_word(word, tables))

    resolved = F.transform(
        "texts", lambda t: F.struct(t.doc_id, F.transform(t.parts, resolve_ids))
    )
    encoded = chunks.select(
        "texts", _with_rank_map(ranks, encode_uncached).alias("folded")
    )
    parts = encoded.select(F.inline(resolved).alias("doc_id", "parts"))
    return parts.select("doc_id", F.flatten("parts").alias("ids"))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, ids, bytes) by concatenating the token bytes.

    Null and empty arrays produce no bytes, and null or unknown ids are skipped. Every row is
    decoded in full, including duplicates. Other columns are ignored; empty input returns no rows.
    """
    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    tokens_by_id = {rank: token for token, rank in ranks.of_token.items()}
    return rows.withColumn("bytes", concat_token_bytes(rows.ids, tokens_by_id))


def pack_ids(ids: Column, ranks: Ranks) -> Column:
    """Pack ids as little-endian unsigned 32-bit integers, the format that trainers read."""
    return concat_token_bytes(
        ids, {rank: rank.to_bytes(4, "little") for rank in ranks.of_token.values()}
    )


def concat_token_bytes(ids: Column, bytes_by_id: Mapping[int, bytes]) -> Column:
    """Concatenate the bytes for each id, skipping ids that are not in the mapping."""
    b64_values = [
        base64.b64encode(bytes_by_id.get(n, b"")).decode()
        for n in range(max(bytes_by_id) + 1)
    ]
    # Casts between binary and string preserve bytes, and only strings concatenate in linear time.
    table = _literal(b64_values, "array<binary>").cast("array<string>")
    return F.concat_ws("", F.transform(ids, lambda n: F.get(table, n))).cast("binary")


def encode_word(word: Column, ranks: Ranks) -> Column:
    """Encode a non-empty binary word as token ids. Select the result as a top-level column."""
    return _with_rank_map(ranks, lambda tables: _encode_word(word, tables))


def _with_rank_map(ranks: Ranks, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the literal BPE lookup tables, as a single-row generator expression.

    Whenever Spark describes a plan, it prints a literal once per enclosing expression. This one is
    over a megabyte long, so it is bound once, in the outermost expression.
    """

    def to_symbol(token: bytes) -> str:
        return chr(
            token[0] if len(token) == 1 else _FIRST_SYMBOL + ranks.of_token[token]
        )

    buckets = [{} for _ in range(len(ranks.of_token) // _KEYS_PER_MAP)]
    max_digits = [2 * (_PREFIX_BYTES - 1)] * len(ranks.of_token)
    for token, parts in ranks.parts.items():
        key = base64.b16encode(token)
        buckets[zlib.crc32(key) % len(buckets)][key.decode()] = "".join(
            map(to_symbol, (token, *parts))
        )
        prefix_bucket = zlib.crc32(key[: 2 * _PREFIX_BYTES]) % len(max_digits)
        max_digits[prefix_bucket] = max(max_digits[prefix_bucket], len(key))
    byte_ranks = [ranks.of_token[bytes([byte])] for byte in range(256)]
    tables = {
        "merges": buckets,
        "digits": max_digits,
        "reach": max(max_digits) // 2,
        "of_bytes": byte_ranks,
    }
    schema = """array<struct<merges: array<map<{}, string>>, digits: array<int>, reach: int,
        of_bytes: array<int>>>"""
    literal = _literal([tables], schema.format("string")).cast(schema.format("binary"))
    return F.explode(F.transform(literal, func))


def _encode_word(word: Column, tables: Column) -> Column:
    """Encode a non-empty binary word as token ids."""

    def apply_merge(symbols: Column, merge: Column) -> Column:
        return F.replace(symbols, F.substring(merge, 2, 2), F.substring(merge, 1, 1))

    def to_rank(symbol: Column) -> Column:
        code_point = F.ascii(symbol)
        return F.coalesce(
            F.get(tables.of_bytes, code_point), code_point - _FIRST_SYMBOL
        )

    merged = F.aggregate(
        _ranked_merges(word, tables), F.decode(word, "ISO-8859-1"), apply_merge
    )
    return F.transform(F.split(merged, ""), to_rank)


def _ranked_merges(word: Column, tables: Column) -> Column:
    """Return the merges whose tokens occur in the word, sorted by rank.

    Each merge is a string of three symbols: the token and its two parts. Substrings of the word are
    hex-encoded for the lookup, since JSON keys must be text.
    """

    def get_bucket(key: Column, buckets: Column) -> Column:
        return buckets[(F.crc32(key) % F.size(buckets)).cast("int")]

    def find_prefix_merges(substring: Column) -> Column:
        def look_up(size: Column) -> Column:
            key = F.substring(substring, F.lit(1), size)
            return get_bucket(key, tables.merges)[key]

        max_digits = get_bucket(
            F.substring(substring, 1, 2 * _PREFIX_BYTES), tables.digits
        )
        sizes = F.sequence(F.lit(4), F.least(F.length(substring), max_digits), F.lit(2))
        return F.transform(sizes, look_up)

    positions = F.sequence(F.lit(1), F.length(word) - 1)
    substrings = F.transform(
        positions, lambda pos: F.hex(F.substring(word, pos, tables.reach))
    )
    distinct_substrings = F.array_distinct(substrings).cast("array<binary>")
    merges = F.flatten(F.transform(distinct_substrings, find_prefix_merges))
    sorted_merges = F.sort_array(F.array_distinct(F.array_compact(merges)))
    return F.when(F.length(word) > 1, sorted_merges).otherwise(F.array())


def _literal(value: list, schema: str) -> Column:
    """Build a constant that Spark parses once. `lit` would create an expression per element."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=",:")), schema
    )


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Apply lower-ranked merges to the token's bytes to find the only pair that can produce it."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) >= token_rank:
            raise ValueError(f"no two tokens of lower rank merge into {token!r}")
        pos = pair_ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts[0], parts[1]


def _encode_frequent_words(
    texts: DataFrame, split: PreTokenizer, ranks: Ranks, max_bytes: int
) -> _WordCache:
    """Encode the most frequent words into a cache that is guaranteed to fit in `max_bytes`."""

    def count_words(chunk: pa.RecordBatch) -> list:
        return split(chunk["text"])[0].value_counts().flatten()

    counts = count_in_texts(texts, count_words, "word binary")
    with stored_briefly(
        counts.selectExpr("word", "int(4 * log2(count)) as band")
    ) as words:
        # Besides its own bytes, a word needs a hash, two offsets and up to one 4-byte id per byte.
        band_sizes = words.groupBy("band").agg(
            F.sum(16 + 5 * F.length("word").cast("bigint"))
        )
        bands = sorted(band_sizes.collect(), reverse=True)
        running_totals = accumulate(band_size for _, band_size in bands)
        top_bands = [
            band
            for (band, _), total in zip(bands, running_totals)
            if total <= max_bytes
        ]
        frequent = words.filter(words.band.isin(top_bands))
        frequent = stored(
            frequent.repartition(texts.sparkSession.sparkContext.defaultParallelism)
        )
    ids = encode_word(frequent.word, ranks).alias("ids")
    return _WordCache(frequent.select(F.xxhash64("word").alias("hash"), "word", ids))


class _WordCache:
    """A (hash, word, ids) lookup table, searched by hash. Uses a third of the memory of a dict.

    Rows are compressed on the executors, then decompressed and sorted lazily on the first lookup.
    """

    def __init__(self, encoded: DataFrame):
        self._schema = schema = arrow_schema("hash bigint, word binary, ids array<int>")

        def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, schema, options=options) as stream:
                for batch in batches:
                    stream.write_batch(batch.cast(schema))
            yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})

        self._parts = [
            row.part for row in encoded.mapInArrow(compress, "part binary").collect()
        ]

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word, or null on a cache miss."""
        hashes, cached_words, ids = self._by_hash
        indices = np.searchsorted(hashes, word_hashes(words))
        return ids.take(
            pc.if_else(pc.equal(cached_words.take(indices), words), indices, None)
        )

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
        batches = (batch for part in self._parts for batch in pa.ipc.open_stream(part))
        hashes, *columns = pa.Table.from_batches(batches, self._schema).columns
        order = np.argsort(hashes := hashes.to_numpy())
        # Append a null sentinel row for hashes greater than every cached hash.
        indices = pa.concat_arrays([pa.array(order), pa.nulls(1, pa.int64())])
        self._parts = None
        return hashes[order], *(
            column.take(indices).combine_chunks() for column in columns
        )


def _look_up_words(
    split: PreTokenizer, known: Broadcast, chunk: pa.RecordBatch
) -> list:
    """Return one row with the chunk's distinct uncached words and each text as a list of parts.

    A part holds either the token ids for a run of cached words or the index of one uncached word.
    """
    words, offsets = split(chunk["text"])
    dict_encoded = words.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    ids = known.value.ids_of(dict_encoded.dictionary)
    is_uncached = ids.is_null().to_numpy(zero_copy_only=False)
    uncached_indices = np.where(
        is_uncached, np.cumsum(is_uncached, dtype=np.int32) - 1, -1
    )

    uncached_positions = np.flatnonzero(is_uncached[codes])
    part_offsets = np.unique(
        np.concatenate([offsets, uncached_positions, uncached_positions + 1])
    )
    ordered_ids = ids.take(codes)
    parts = build_struct_lists(
        np.searchsorted(offsets, part_offsets[:-1], "right") - 1,
        len(chunk),
        ids=pa.ListArray.from_arrays(
            ordered_ids.offsets.take(part_offsets), ordered_ids.values
        ),
        unknown=uncached_indices[codes[part_offsets[:-1]]],
    )
    texts = build_struct_lists(
        np.zeros(len(chunk)), 1, doc_id=chunk["doc_id"], parts=parts
    )
    uncached_words = dict_encoded.dictionary.filter(is_uncached)
    return [pa.ListArray.from_arrays([0, len(uncached_words)], uncached_words), texts]
