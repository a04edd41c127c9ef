"""Encode a corpus as blocks of word ids, using a vocabulary table that need not fit in one task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import sizes_to_offsets
from mailsift.llm.frames import (
    map_rows,
    map_texts,
    stored,
    stored_briefly,
    select_texts,
)
from mailsift.llm.packing import group_by_shard, pack, unpack
from mailsift.llm.words import NON_SPACE, split_words, word_hashes
from mailsift.operators.skew import with_row_number

BLOCK_BYTES = 8 << 20

# End-of-text token. It cannot collide with a word because words never contain whitespace.
END_TOKEN = "\n"
# Reserved ids below the word ids: n-gram padding, start of text, and out-of-vocabulary word.
BLANK, START, UNKNOWN, FIRST_WORD = range(4)

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, learn array<boolean>, lengths array<bigint>, tokens binary"
)
# `words` is space-delimited, and `entries` holds packed (block-local code, count) rows.
_WORDS_SCHEMA = "words string, entries binary"


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenized corpus: a (word, id, count) `vocabulary` and one `blocks` row per document batch.

    Each block holds its documents' `doc_ids`, training flags (`learn`), token counts (`lengths`)
    and packed token ids (`tokens`).
    """

    vocabulary: DataFrame
    blocks: DataFrame


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts: `sizes[i]` consecutive ids occur `counts[i]` times each.

    Ids are assigned by descending count. N tokens have fewer than sqrt(2N) distinct counts, so
    this fits in any task regardless of vocabulary size.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordCounts:
        histogram = (
            vocabulary.groupBy("count").agg(F.count("*").alias("size")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        return cls(histogram["count"].to_numpy(), histogram["size"].to_numpy())

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def words(self) -> int:
        return int(self.sizes.sum())

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(
            FIRST_WORD + sizes_to_offsets(self.sizes)[:-1], ids, "right"
        )
        return np.concatenate([[0], self.counts])[run_idx]


def build_token_blocks(
    documents: DataFrame,
    is_training: Column,
    shard_size: int,
    vocabulary: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> TokenBlocks:
    """Encode each (doc_id, text) as token ids: its ASCII-lowercased words, then an end token.

    If `vocabulary` is omitted, it is built from the documents where `is_training` is true. Each
    block deduplicates its words before the shuffle and emits one row per shard of about
    `shard_size` words, so frequent words do not cause skew.
    """
    texts = select_texts(
        documents, F.coalesce(is_training, F.lit(False)).alias("learn")
    )
    encoded = map_texts(
        texts,
        _encode_block,
        f"{_BLOCK_SCHEMA}, {_WORDS_SCHEMA}, size bigint",
        block_bytes,
    )
    with stored_briefly(
        encoded.withColumn("block", F.monotonically_increasing_id())
    ) as blocks:
        shards = math.ceil((blocks.agg(F.sum("size")).first()[0] or 1) / shard_size)
        cells = map_rows(
            blocks.select("block", "words", "entries"),
            partial(_shard_words, shards),
            f"shard bigint, block bigint, {_WORDS_SCHEMA}",
        ).groupBy("shard")
        if vocabulary is None:
            counts = stored(
                cells.applyInArrow(_count_words, "word string, count bigint")
            )
            ranked = with_row_number(counts, [], [F.desc("count"), "word"])
            ranked = ranked.selectExpr(
                "word", f"position + {FIRST_WORD - 1} as id", "count"
            )
            vocabulary = stored(ranked)
        sharded_vocab = vocabulary.selectExpr(
            "word", "id", f"pmod(xxhash64(word), {shards}) as shard"
        )
        ids = cells.cogroup(sharded_vocab.groupBy("shard"))
        ids = stored(ids.applyInArrow(_lookup_token_ids, "block bigint, ids binary"))
        remapped_blocks = (
            blocks.drop("words", "entries", "size")
            .groupBy("block")
            .cogroup(ids.groupBy("block"))
            .applyInArrow(_remap_token_ids, f"{_BLOCK_SCHEMA}, block bigint")
        )
        return TokenBlocks(vocabulary, stored(remapped_blocks))


def _encode_block(chunk: pa.RecordBatch) -> list:
    words = split_words(chunk["text"], NON_SPACE)
    block_vocab = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    codes = np.insert(
        words.codes.astype(np.int64), words.bounds[1:], len(block_vocab) - 1
    )
    lengths = np.diff(words.bounds) + 1
    training_mask = np.repeat(chunk["learn"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(codes[training_mask], minlength=len(block_vocab))
    entries = pack(np.column_stack([np.arange(len(block_vocab)), counts]))
    doc_columns = (chunk["doc_id"], chunk["learn"], pa.array(lengths))
    list_columns = (
        pa.ListArray.from_arrays([0, len(chunk)], values) for values in doc_columns
    )
    return [
        *list_columns,
        pack(codes[:, None]),
        _join_words(block_vocab, [0, len(block_vocab)]),
        entries,
        [len(block_vocab)],
    ]


def _join_words(words: pa.Array, offsets: list | np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.array(offsets, np.int32), words), " "
    )


def _split_cell_words(cells: pa.RecordBatch | pa.Table) -> pa.Array:
    return pc.split_pattern(
        pa.chunked_array(cells["words"]).combine_chunks(), " "
    ).flatten()


def _shard_words(shards: int, block: pa.RecordBatch) -> pa.RecordBatch:
    words = _split_cell_words(block)
    order, shard_ids, offsets = group_by_shard(word_hashes(words), shards)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "words": _join_words(words.take(order), offsets),
            "entries": pack(
                unpack(block["entries"], 2)[0].take(order, axis=0), offsets
            ),
        }
    )


def _count_words(cells: pa.Table) -> pa.Table:
    words = _split_cell_words(cells).dictionary_encode()
    counts = np.bincount(words.indices, unpack(cells["entries"], 2)[0][:, 1]).astype(
        np.int64
    )
    return pa.table({"word": words.dictionary, "count": counts}).filter(counts > 0)


def _lookup_token_ids(cells: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Return packed (block-local code, token id) rows for each (shard, block) cell."""
    entries, offsets = unpack(cells["entries"], 2)
    vocab_idx = pc.index_in(_split_cell_words(cells), vocabulary["word"])
    entries[:, 1] = vocabulary["id"].take(vocab_idx).fill_null(UNKNOWN)
    return pa.table({"block": cells["block"], "ids": pack(entries, offsets)})


def _remap_token_ids(block: pa.Table, ids: pa.Table) -> pa.Table:
    pairs = unpack(ids["ids"], 2)[0]
    code_to_id = np.empty(len(pairs), np.int64)
    code_to_id[pairs[:, 0]] = pairs[:, 1]
    tokens = pack(code_to_id[unpack(block["tokens"], 1)[0]])
    return block.set_column(block.column_names.index("tokens"), "tokens", tokens)
