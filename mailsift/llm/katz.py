"""An n-gram language model with Good-Turing discounts and back-off (Katz, 1987).

    P(w | h) = d(c) * c / total(h)       if h w was seen c times
             = weight(h) * P(w | h')     otherwise, where h' is h without its first word

The model uses no pruning or feature hashing: every training n-gram is keyed by its exact word ids
in sharded tables. N-grams are partitioned by their last two ids, which co-locates them with the
lower-order n-grams they back off to (Brants et al., 2007).

Keys have a fixed width equal to the model order, and shorter n-grams are left-padded with `BLANK`.
A context key is an n-gram key with the predicted word replaced by `BLANK`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.arrays import sizes_to_offsets, expand_ranges, mix64
from mailsift.llm.frames import map_rows, stored
from mailsift.llm.packing import (
    group_by_shard,
    count_rows,
    distinct_rows,
    look_up,
    pack,
    unpack,
)
from mailsift.llm.token_blocks import (
    BLANK,
    BLOCK_BYTES,
    START,
    WordCounts,
    build_token_blocks,
)
from mailsift.storage import filesystem

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
SHARD_SIZE = 1_000_000

_CELLS_SCHEMA = "shard bigint, cell binary"
_TABLES = "vocabulary", "ngrams", "contexts"
_PARAMS_SCHEMA = "order int, shards bigint, discounts array<array<double>>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzParams:
    """Model parameters small enough to send to every task. `discounts[n, c]` is d(c) at order n."""

    order: int
    shards: int
    word_counts: WordCounts
    discounts: np.ndarray

    def discounted(self, order: int | np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (
            counts * self.discounts[order, np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )

    def unigram_mass(self) -> tuple[float, float]:
        """Return the total unigram count and the mass reserved for out-of-vocabulary words."""
        counts = self.word_counts.counts
        frequencies = self.word_counts.sizes
        return _reserve_backoff_mass(
            self.word_counts.tokens, (counts - self.discounted(1, counts)) @ frequencies
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model backed by materialized tables.

    `vocabulary` has columns (word, id, count). `ngrams` and `contexts` have one packed cell per
    shard, holding rows of (key, count, 0) and (key, total, log10 back-off weight) respectively.
    """

    vocabulary: DataFrame
    ngrams: DataFrame
    contexts: DataFrame
    estimates: KatzParams

    def score(self, documents: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
        """Score new documents, returning the same columns as `fit_and_score`."""
        corpus = build_token_blocks(
            documents, F.lit(False), shard_size, self.vocabulary
        )
        return _score(self, corpus.blocks, shard_size)

    def save(self, path: str) -> None:
        """Write the model as Parquet tables under `path`. An existing model is not overwritten."""
        params_rows = [
            (
                self.estimates.order,
                self.estimates.shards,
                self.estimates.discounts.tolist(),
            )
        ]
        params_df = self.vocabulary.sparkSession.createDataFrame(
            params_rows, _PARAMS_SCHEMA
        )
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}", compression="zstd")
        params_df.coalesce(1).write.parquet(f"{path}/estimates")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by `save`, for scoring in a later session."""
        *tables, params_df = (
            spark.read.parquet(filesystem.literal(f"{path}/{name}"))
            for name in (*_TABLES, "estimates")
        )
        order, shards, discounts = params_df.first()
        return cls(
            *tables,
            KatzParams(order, shards, WordCounts.of(tables[0]), np.array(discounts)),
        )


def fit_and_score(
    documents: DataFrame,
    learn: Column,
    order: int = 2,
    shard_size: int = SHARD_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the (doc_id, text) rows where `learn` is true, then score all rows.

    The output has each document's token count (`n_tokens`), in-vocabulary token count (`n_known`),
    log10 probability (`score`) and add-half unigram baseline (`unigram_score`), plus the size of
    the training corpus (`train_tokens`). Out-of-vocabulary (OOV) words are treated as a single
    word, which receives the mass reserved by unigram discounting.

    Long texts are counted and scored without truncation.

    A null or empty text consists of only its end token, and a null `learn` is treated as false.
    With no training data, every token is OOV and every score is 0. Rows are not deduplicated, rows
    with a null id are dropped, extra columns are ignored, and empty input produces no rows. Each
    shard holds about `shard_size` n-grams. Above order 2, shards can be skewed: the shard of a
    frequent bigram also has an entry for each distinct word preceding it.
    """
    if order < 2:
        raise ValueError("a back-off model needs an order of at least 2")
    corpus = build_token_blocks(documents, learn, shard_size, block_bytes=block_bytes)
    word_counts = WordCounts.of(corpus.vocabulary)
    shards = max(math.ceil(word_counts.tokens * (order - 1) / shard_size), 1)
    ngrams_df = stored(
        map_rows(corpus.blocks, partial(_count_block, order, shards), _CELLS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda cells: _sum_counts(order, cells),
            f"{_CELLS_SCHEMA}, rare array<bigint>",
        )
    )
    estimates = KatzParams(
        order, shards, word_counts, _estimate_discounts(order, word_counts, ngrams_df)
    )
    contexts_df = stored(
        map_rows(
            ngrams_df.select("cell"), partial(_sum_followers, estimates), _CELLS_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda cells: _compute_backoff_weights(estimates, cells), _CELLS_SCHEMA
        )
    )
    model = KatzModel(corpus.vocabulary, ngrams_df.drop("rare"), contexts_df, estimates)
    return model, _score(model, corpus.blocks, shard_size)


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Compute the discount d(c) for each count c from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    `frequencies[c]` is the number of n-grams seen c times. Where the frequencies are too irregular
    to give a value between 0 and 1, d(c) falls back to 1 (no discount).
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turing_ratios = (
            (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
        )
        cutoff_correction = (
            (MAX_DISCOUNTED_COUNT + 1) * frequencies[-1] / frequencies[1]
        )
        discounts = (turing_ratios - cutoff_correction) / (1 - cutoff_correction)
    return np.pad(
        np.where((discounts > 0) & (discounts < 1), discounts, 1), 1, constant_values=1
    )


def _estimate_discounts(
    order: int, word_counts: WordCounts, ngrams_df: DataFrame
) -> np.ndarray:
    frequencies = np.zeros((order + 1, MAX_DISCOUNTED_COUNT + 2))
    for flat_idx, total in (
        ngrams_df.select(F.posexplode("rare")).groupBy("pos").sum("col").collect()
    ):
        frequencies.flat[flat_idx] = total
    is_rare = word_counts.counts <= MAX_DISCOUNTED_COUNT + 1
    frequencies[1, word_counts.counts[is_rare]] = word_counts.sizes[is_rare]
    return np.array([good_turing_discounts(row) for row in frequencies])


def _reserve_backoff_mass(total, backoff_mass):
    """Add a pseudocount where discounting reserves no mass, so no word has zero probability."""
    return total + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


def _score(model: KatzModel, blocks_df: DataFrame, shard_size: int) -> DataFrame:
    """Look up each block's distinct keys in the model shards, then score the block's tokens.

    When the input is much larger than the training corpus, the lookup is salted: each shard is
    replicated per `lane` value, and each replica serves a subset of the blocks.
    """
    estimates = model.estimates
    num_tokens = (
        blocks_df.select(F.explode("lengths")).agg(F.sum("col")).first()[0] or 0
    )
    num_replicas = max(
        round(num_tokens * (estimates.order - 1) / (estimates.shards * shard_size)), 1
    )
    lookup_df = model.ngrams.union(model.contexts)
    lookup_df = lookup_df.withColumn(
        "lane", F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
    )
    responses_df = stored(
        map_rows(
            blocks_df,
            partial(_build_lookup_requests, estimates),
            f"{_CELLS_SCHEMA}, block bigint",
        )
        .withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(num_replicas)))
        .groupBy("shard", "lane")
        .cogroup(lookup_df.groupBy("shard", "lane"))
        .applyInArrow(
            lambda requests, lookup_table: _resolve_lookup_requests(
                estimates.order, requests, lookup_table
            ),
            f"{_CELLS_SCHEMA}, block bigint",
        )
    )
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(
            lambda block, responses: _score_block(estimates, block, responses),
            _SCORES_SCHEMA,
        )
    )
    return scores_df.withColumn(
        "train_tokens", F.lit(estimates.word_counts.tokens).cast("bigint")
    )


def _list_to_numpy(block: pa.RecordBatch | pa.Table, column_name: str) -> np.ndarray:
    return block[column_name][0].values.to_numpy(zero_copy_only=False)


def _ngram_keys(order: int, block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Build a block's n-gram keys, where `keys[n - 2, t]` is the n-gram ending at token `t`."""
    tokens = unpack(block["tokens"], 1)[0].ravel()
    lengths = _list_to_numpy(block, "lengths")
    positions = expand_ranges(np.zeros_like(lengths), lengths)
    keys = np.full((order - 1, len(tokens), order), BLANK)
    for lag in range(order):
        keys[max(lag - 1, 0) :, :, -1 - lag] = np.where(
            positions < lag, START, np.roll(tokens, lag)
        )
    return keys


def _context_keys(keys: np.ndarray) -> np.ndarray:
    contexts = keys.copy()
    contexts[:, -1] = BLANK
    return contexts


def _backoff_keys(keys: np.ndarray) -> np.ndarray:
    lower_order_keys = keys.copy()
    lower_order_keys[np.arange(len(keys)), (keys != BLANK).argmax(axis=1)] = BLANK
    return lower_order_keys


def _group_keys_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return group_by_shard(
        mix64(mix64(keys[:, -2]) + keys[:, -1].view(np.uint64)), shards
    )


def _to_shards(keys: np.ndarray, shards: int, *values: np.ndarray) -> pa.RecordBatch:
    sort_idx, shard_ids, bounds = _group_keys_by_shard(keys, shards)
    rows = np.column_stack([keys, *(value.view(np.int64) for value in values)])
    return pa.record_batch(
        {"shard": shard_ids, "cell": pack(rows.take(sort_idx, axis=0), bounds)}
    )


def _count_block(order: int, shards: int, block: pa.RecordBatch) -> pa.RecordBatch:
    train_mask = np.repeat(
        _list_to_numpy(block, "learn"), _list_to_numpy(block, "lengths")
    )
    keys, counts = count_rows(
        _ngram_keys(order, block).compress(train_mask, 1).reshape(-1, order)
    )
    return _to_shards(keys, shards, counts)


def _sum_counts(order: int, cells: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts. `rare` is a histogram of rare n-grams by order and count."""
    rows = unpack(cells["cell"], order + 1)[0]
    keys, inverse = distinct_rows(rows[:, :order])
    counts = np.bincount(inverse, rows[:, order]).astype(np.int64)
    frequencies = np.zeros((order + 1, MAX_DISCOUNTED_COUNT + 2), np.int64)
    is_rare = counts <= MAX_DISCOUNTED_COUNT + 1
    np.add.at(
        frequencies, (np.count_nonzero(keys, axis=1)[is_rare], counts[is_rare]), 1
    )
    cell = pack(np.column_stack([keys, counts, np.zeros_like(counts)]))
    return pa.table(
        {"shard": cells["shard"][:1], "cell": cell, "rare": [frequencies.ravel()]}
    )


def _sum_followers(estimates: KatzParams, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Pre-aggregate one shard's n-grams by context.

    The three partial sums are the raw counts, the mass removed by discounting, and the discounted
    lower-order counts. The n-grams of a frequent context span all shards and are never collected
    in a single task.
    """
    rows = unpack(shard["cell"], estimates.order + 2)[0]
    keys, counts = rows[:, :-2], rows[:, -2]
    orders = np.count_nonzero(keys, axis=1)
    discounted_counts = estimates.discounted(orders, counts)
    lower_order_counts = estimates.discounted(1, estimates.word_counts[keys[:, -1]])
    if (is_higher_order := orders > 2).any():
        lower_order_counts[is_higher_order] = look_up(
            keys, discounted_counts, _backoff_keys(keys[is_higher_order])
        )
    contexts, inverse = distinct_rows(_context_keys(keys))
    total, backoff_mass, seen_mass = (
        np.bincount(inverse, values)
        for values in (counts, counts - discounted_counts, lower_order_counts)
    )
    return _to_shards(
        contexts, estimates.shards, total.astype(np.int64), backoff_mass, seen_mass
    )


def _compute_backoff_weights(estimates: KatzParams, cells: pa.Table) -> pa.Table:
    """Compute weights that distribute exactly each context's reserved mass over unseen words."""
    rows = unpack(cells["cell"], estimates.order + 3)[0]
    keys, inverse = distinct_rows(rows[:, :-3])
    backoff_mass, seen_mass = (
        np.bincount(inverse, rows[:, column].view(np.float64)) for column in (-2, -1)
    )
    total, backoff_mass = _reserve_backoff_mass(
        np.bincount(inverse, rows[:, -3]), backoff_mass
    )
    lower_order_total = np.full(len(keys), float(estimates.unigram_mass()[0]))
    if (is_higher_order := np.count_nonzero(keys, axis=1) > 1).any():
        lower_order_total[is_higher_order] = look_up(
            keys, total, _backoff_keys(keys[is_higher_order])
        )
    log_weights = np.log10(backoff_mass / total) - np.log10(
        (lower_order_total - seen_mass) / lower_order_total
    )
    cell = pack(
        np.column_stack([keys, total.astype(np.int64), log_weights.view(np.int64)])
    )
    return pa.table({"shard": cells["shard"][:1], "cell": cell})


def _with_contexts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys with distinct contexts appended, and each n-gram's context index."""
    contexts, inverse = distinct_rows(_context_keys(ngrams))
    return np.concatenate([ngrams, contexts]), len(ngrams) + inverse


def _build_lookup_requests(
    estimates: KatzParams, block: pa.RecordBatch
) -> pa.RecordBatch:
    ngrams, _ = count_rows(
        _ngram_keys(estimates.order, block).reshape(-1, estimates.order)
    )
    cells = _to_shards(_with_contexts(ngrams)[0], estimates.shards)
    return cells.append_column("block", pa.repeat(block["block"][0], len(cells)))


def _resolve_lookup_requests(
    order: int, requests: pa.Table, lookup_table: pa.Table
) -> pa.Table:
    query_keys, bounds = unpack(requests["cell"], order)
    rows = unpack(lookup_table["cell"], order + 2)[0]
    cells = pack(look_up(rows[:, :order], rows[:, order:], query_keys), bounds)
    return pa.table(
        {"shard": requests["shard"], "cell": cells, "block": requests["block"]}
    )


def _score_block(
    estimates: KatzParams, block: pa.Table, responses: pa.Table
) -> pa.Table:
    ngrams, inverse = distinct_rows(
        _ngram_keys(estimates.order, block).reshape(-1, estimates.order)
    )
    token_to_ngram = inverse.reshape(estimates.order - 1, -1)
    keys, ngram_to_context = _with_contexts(ngrams)
    lookup_values = np.empty((len(keys), 2), np.int64)
    lookup_values[_group_keys_by_shard(keys, estimates.shards)[0]] = unpack(
        responses.sort_by("shard")["cell"], 2
    )[0]
    counts = lookup_values[:, 0]
    log_weights = lookup_values[:, 1].view(np.float64)
    word_counts = estimates.word_counts[ngrams[:, -1]][token_to_ngram[0]]

    def log_probability(n: int, token_idx: np.ndarray) -> np.ndarray:
        if n == 1:
            total, oov_mass = estimates.unigram_mass()
            count = word_counts[token_idx]
            return np.log10(
                np.where(count > 0, estimates.discounted(1, count), oov_mass) / total
            )
        ngram_idx = token_to_ngram[n - 2][token_idx]
        count = counts[ngram_idx]
        context_idx = ngram_to_context[ngram_idx]
        is_seen = count > 0
        log_probs = np.empty(len(token_idx))
        log_probs[is_seen] = np.log10(
            estimates.discounted(n, count[is_seen]) / counts[context_idx[is_seen]]
        )
        log_probs[~is_seen] = log_weights[context_idx[~is_seen]] + log_probability(
            n - 1, token_idx[~is_seen]
        )
        return log_probs

    lengths = _list_to_numpy(block, "lengths")
    sum_by_document = partial(np.add.reduceat, indices=sizes_to_offsets(lengths)[:-1])
    smoothed_total = estimates.word_counts.tokens + 0.5 * (
        estimates.word_counts.words + 1
    )
    return pa.table(
        {
            "doc_id": _list_to_numpy(block, "doc_ids"),
            "n_tokens": lengths,
            "n_known": sum_by_document(word_counts > 0, dtype=np.int64),
            "unigram_score": sum_by_document(
                np.log10((word_counts + 0.5) / smoothed_total)
            ),
            "score": sum_by_document(
                log_probability(estimates.order, np.arange(len(word_counts)))
            ),
        }
    )
