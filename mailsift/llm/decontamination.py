"""Detect benchmark items in training text, including edited copies.

Rare n-grams from the items serve as seeds (`grams`). Seeds may skip words, so evenly spaced edits
cannot hide a copy. A single scan finds candidate seed positions, and a join maps them to items.
Hits are chained along their diagonal. A document is only read again, for Smith-Waterman alignment
around a chain, if that chain covers several words of an item.

Seed rarity is based on the corpus-wide frequencies of the individual words. The frequency of the
n-gram itself would be the wrong measure: the more an item had leaked, the fewer seeds it would get.

Passages shared by many items are seeded and aligned once for all of them. A document is then
aligned with the individual items only if it matches enough of the passage to count as a copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm import grams
from mailsift.llm.arrays import merge_ranges
from mailsift.llm.bit_filter import FILTER_BITS, BitFilter
from mailsift.llm.counting import count_in_texts
from mailsift.llm.frames import arrow_schema, map_texts, stored, select_texts
from mailsift.llm.words import word_hashes
from mailsift.operators.skew import lookup_join, materialize_with_stats

MATCH, MISMATCH, GAP = 2, -1, -1

# Hits are chained within overlapping bands of this many diagonals.
_BAND_WIDTH = 16
_LEAKS_TYPE = (
    "array<struct<item_id: bigint, score: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seed selection settings and match thresholds.

    A seed has three words whose probability of co-occurring by chance is below 2 ** -`seed_bits`,
    regardless of corpus size. Each item also uses the rarer half of its n-grams and every window of
    `enough_words` words. N-grams found in more than `seed_items` items, such as a boilerplate
    question, are treated as shared. A passage is aligned if its seeds cover `chain_words` words of
    an item or, for a short item, as many words as a copy requires.

    A passage counts as a copy if it reaches `min_score` times the score of an exact match, or the
    score of `enough_words` exactly matching words (twice as many characters in scripts without
    spaces). It must also match at least three words, or both words of a two-word item. The scan
    filters have 2 ** `filter_bits` bits.
    """

    seed_bits: float = 20.0
    seed_items: int = 16
    chain_words: int = 6
    min_score: float = 0.5
    enough_words: int = 13
    filter_bits: int = FILTER_BITS

    def __post_init__(self):
        if not 3 <= self.enough_words < 63:
            raise ValueError(f"enough_words must be from 3 to 62: {self.enough_words}")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Check (doc_id, text) rows against (item_id, text) and return (doc_id, contaminated, leaks).

    `leaks` holds the best passage for each copied item, ordered by `item_id`: its `score` as a
    fraction of the exact-match score, and its `start` and `end` word offsets. Ties go to the first
    passage. Matching ignores punctuation, whitespace and ASCII case. In scripts without spaces,
    such as Japanese, each character counts as a word.

    Null and empty documents are never flagged, and long ones are not truncated. Items with a null
    id or fewer than two words never match. Duplicate rows in either table do not change which
    documents are flagged but count towards word frequencies. Documents with a null id are dropped,
    other columns are ignored, an empty benchmark flags nothing, and an empty corpus yields no rows.
    """
    texts = select_texts(documents)
    items = map_texts(
        select_texts(benchmark.selectExpr("item_id as doc_id", "text")).distinct(),
        partial(_prepare_items, sensitivity),
        "item_id bigint, words array<bigint>, needed double",
    )
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")))
    scored_ngrams = stored(_score_ngrams(texts, items, sensitivity))
    members = materialize_with_stats(_find_shared_passages(items, scored_ngrams))
    seeds = scored_ngrams.filter("rare and not shared")
    if members.count:
        item_passages = members.rows.selectExpr("member as item", "passage", "offset")
        shared = scored_ngrams.filter("rare and shared").join(item_passages, "item")
        shared = shared.withColumns(
            {"item": F.col("passage"), "at": F.expr("at - offset")}
        )
        seeds = seeds.union(shared.select(seeds.columns).distinct())

    chains = stored(_find_seed_chains(texts, seeds, sensitivity))
    candidates = stored(_filter_candidate_texts(texts, chains, sensitivity.filter_bits))
    if members.count:
        chains = chains.union(
            _find_shared_passage_matches(candidates, chains, members.rows)
        )
    return (
        texts.select("doc_id")
        .join(
            stored(
                _align_candidates(candidates, chains, items).filter("size(leaks) > 0")
            ),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "leaks is not null as contaminated",
            "coalesce(leaks, array()) leaks",
        )
    )


def _find_seed_chains(
    texts: DataFrame, seeds: DataFrame, sensitivity: DecontaminationConfig
) -> DataFrame:
    """Return (doc_id, item, start) where seeds on nearby diagonals cover enough of an item."""
    # Circular 64-bit mask of the words a seed covers. A chain spans far fewer than 64 words.
    coverage_expr = "shiftleft(shape, at) | shiftrightunsigned(shape, -at) as covered"
    chain_expr = f"int(least(ceil(needed), {sensitivity.chain_words})) as chain"
    seeds = materialize_with_stats(
        seeds.selectExpr("gram", "item", "at", coverage_expr, chain_expr),
        F.min("chain"),
    )
    shapes = grams.text_shapes(
        sensitivity.enough_words, pairs=seeds.figures[0] in (1, 2)
    )
    seed_filter = BitFilter(seeds.rows.select("gram"), sensitivity.filter_bits)
    hits = map_texts(
        texts,
        partial(_find_seed_hits, shapes, seed_filter),
        "doc_id bigint, gram bigint, place bigint",
    )
    half_band = f"floor(start / {_BAND_WIDTH // 2})"
    return (
        lookup_join(
            hits if seeds.is_small else stored(hits), seeds, ["gram"], ["doc_id"]
        )
        .withColumn("start", F.expr("place - at"))
        .withColumn("band", F.expr(f"explode(array({half_band}, {half_band} + 1))"))
        .groupBy("doc_id", "item", "band")
        .agg(
            F.min("start").alias("start"),
            F.expr("bit_count(bit_or(covered)) >= min(chain) long"),
        )
        .filter("long")
        .select("doc_id", "item", "start")
    )


def _filter_candidate_texts(
    texts: DataFrame, chains: DataFrame, filter_bits: int
) -> DataFrame:
    """Keep documents with a seed chain, plus a few false positives, without shuffling any text."""
    doc_filter = BitFilter(chains.select(F.xxhash64("doc_id")), filter_bits)

    def filter_chunk(chunk: pa.RecordBatch) -> list:
        return chunk.filter(doc_filter.passes(chunk["hash"].to_numpy())).columns[:2]

    hashed = texts.withColumn("hash", F.xxhash64("doc_id"))
    return map_texts(hashed, filter_chunk, "doc_id bigint, text string")


def _align_candidates(
    candidates: DataFrame, chains: DataFrame, items: DataFrame
) -> DataFrame:
    """Align items around each (doc_id, item, start) chain and return (doc_id, leaks)."""
    starts = chains.groupBy("doc_id", "item").agg(
        F.collect_set("start").alias("starts")
    )
    item = F.struct("item_id", "words", "needed", "starts")
    items_by_doc = (
        lookup_join(starts, items, ["item"], salt_by=["doc_id"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
    )
    joined = candidates.join(items_by_doc, "doc_id").dropDuplicates(["doc_id"])
    return map_texts(joined, _align_chunk, f"doc_id bigint, leaks {_LEAKS_TYPE}")


def _find_shared_passages(items: DataFrame, scored_ngrams: DataFrame) -> DataFrame:
    """Return (member, offset, words, needed, passage) for items matchable on shared words alone.

    `words` spans the member's first shared word, at `offset`, through its last, with unshared words
    masked to 0. A copy of the member must score at least as much as `needed` matching words.
    """
    contiguous = scored_ngrams.filter(
        F.col("shared") & F.col("shape").isin(grams.PAIR, grams.TRIPLE)
    )
    shared = contiguous.selectExpr(
        "item", "explode(sequence(at, at + bit_count(shape) - 1)) as at"
    )
    return (
        items.join(
            shared.groupBy("item").agg(F.collect_set("at").alias("places")), "item"
        )
        .filter("size(places) >= needed")
        .selectExpr(
            "item as member",
            "array_min(places) as offset",
            """transform(sequence(array_min(places), array_max(places)),
            at -> if(array_contains(places, at), words[at], 0)) as words""",
            "needed",
        )
        .withColumn("passage", F.xxhash64("words"))
    )


def _find_shared_passage_matches(
    candidates: DataFrame, chains: DataFrame, members: DataFrame
) -> DataFrame:
    """Return (doc_id, item, start) for items that a document matches on shared words alone."""
    passages = members.selectExpr(
        "passage as item", "passage as item_id", "words", "0d as needed"
    )
    aligned = _align_candidates(candidates, chains, passages.distinct())
    scores = stored(aligned.selectExpr("doc_id", "inline(leaks)"))
    scores = scores.selectExpr("doc_id", "item_id as item", "score")
    members = members.selectExpr(
        "passage item", "member", "offset", "needed / size(words) bar"
    )
    # Filter out spurious hits first, so they don't fan out in the join with members.
    min_thresholds = members.groupBy("item").agg(F.min("bar").alias("lowest"))
    matches = lookup_join(scores, min_thresholds, ["item"], ["doc_id"]).filter(
        "score >= lowest"
    )
    return (
        lookup_join(
            chains.join(matches, ["doc_id", "item"]), members, ["item"], ["doc_id"]
        )
        .filter("score >= bar")
        .selectExpr("doc_id", "member as item", "start - offset as start")
    )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _best_alignment_end(item, passage)
    length = _best_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end


def _best_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Run Smith-Waterman row by row, using a running maximum to score gaps within each row."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        end = int(row.argmax())
        if (row[end], -end) > (best[0], -best[2]):
            best = int(row[end]), item_end, end
    return best


def _prepare_items(sensitivity: DecontaminationConfig, chunk: pa.RecordBatch) -> list:
    """Hash each item's words and compute its score threshold, measured in matching words."""
    words, offsets = grams.hash_words(chunk["text"])
    sizes = np.diff(offsets)
    caps = sensitivity.enough_words * (
        1 + grams.count_unspaced(chunk["text"]) / sizes.clip(1)
    )
    thresholds = np.maximum(
        np.minimum(sizes * sensitivity.min_score, caps), np.minimum(sizes, 3)
    )
    return [
        chunk["doc_id"],
        pa.ListArray.from_arrays(offsets.astype(np.int32), words),
        thresholds,
    ]


def _count_words(word_filter: BitFilter, chunk: pa.RecordBatch) -> list:
    """Count the words that pass the filter, and emit the total word count under a null key."""
    words = grams.split(chunk["text"])
    hashes = word_hashes(words.vocabulary)
    mask = word_filter.passes(hashes)
    keys = pa.concat_arrays([pa.array(hashes[mask]), pa.nulls(1, pa.int64())])
    return [keys, np.append(np.bincount(words.codes)[mask], len(words.codes))]


def _score_ngrams(
    texts: DataFrame, items: DataFrame, sensitivity: DecontaminationConfig
) -> DataFrame:
    """Return (gram, item, needed, at, shape, rare, shared) for each n-gram of each item."""
    item_words = items.select("item", F.posexplode("words").alias("at", "word"))
    word_filter = BitFilter(item_words.select("word"), sensitivity.filter_bits)
    counts = materialize_with_stats(
        count_in_texts(texts, partial(_count_words, word_filter), "word bigint")
    )
    total_words = sum(
        row["count"] for row in counts.rows.filter("word is null").collect()
    )

    surprisal = F.log2((total_words + 1) / (F.zeroifnull("count") + 1)).alias("bits")
    item_surprisals = (
        lookup_join(item_words, counts, ["word"], ["item", "at"], "left")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", surprisal)))["bits"].alias(
                "bits"
            )
        )
    )
    schema = (
        "gram bigint, item bigint, needed double, at int, shape bigint, rare boolean"
    )
    score_batches = partial(_score_item_batches, sensitivity, arrow_schema(schema))
    scored_ngrams = stored(
        items.join(item_surprisals, "item").mapInArrow(score_batches, schema)
    )
    item_counts = scored_ngrams.groupBy("gram").agg(
        F.count_distinct("item").alias("items")
    )
    shared_ngrams = item_counts.filter(F.col("items") > sensitivity.seed_items)
    joined = lookup_join(scored_ngrams, shared_ngrams, ["gram"], ["item"], "left")
    return joined.withColumn("shared", F.isnotnull("items")).drop("items")


def _score_item_batches(
    sensitivity: DecontaminationConfig,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, *ngram_columns = grams.extract_item_ngrams(
            batch["words"],
            batch["bits"],
            sensitivity.seed_bits,
            sensitivity.enough_words,
        )
        item_columns = (batch[name].take(rows) for name in ("item", "needed"))
        yield pa.record_batch([hashes, *item_columns, *ngram_columns], schema=schema)


def _find_seed_hits(
    shapes: list[int], seed_filter: BitFilter, chunk: pa.RecordBatch
) -> list:
    hashes, rows, positions, _ = grams.find(
        *grams.hash_words(chunk["text"]), shapes, seed_filter
    )
    return [chunk["doc_id"].take(rows), hashes, positions]


def _align_chunk(chunk: pa.RecordBatch) -> list:
    words, offsets = grams.hash_words(chunk["text"])
    leaks = []
    for text, items in zip(np.split(words, offsets[1:-1]), chunk["items"]):
        matches = (_best_passage(text, item) for item in items.values)
        leaks.append([leak for leak in matches if leak])
    return [chunk["doc_id"], leaks]


def _best_passage(text: np.ndarray, item: pa.StructScalar) -> tuple | None:
    words = item["words"].values.to_numpy()
    starts = item["starts"].values.to_numpy()
    # Beyond this distance from the chain, gap penalties cancel out any alignment score.
    margin = len(words) * MATCH // -GAP + _BAND_WIDTH
    best = (0, 0, 0)
    for window_start, window_end in zip(
        *merge_ranges(np.maximum(starts - margin, 0), starts + len(words) + margin)
    ):
        score, start, end = local_alignment(words, text[window_start:window_end])
        if score > best[0]:
            best = score, window_start + start, window_start + end
    if best[0] >= MATCH * item["needed"].as_py():
        return item["item_id"].as_py(), best[0] / (MATCH * len(words)), *best[1:]
    return None
