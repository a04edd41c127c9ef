"""Word-level language identification, aggregated to a language per document.

Each task fits a conditional random field (CRF) on a bounded random shard of the sampled words, and
Spark averages the weights (Mann et al., 2009). Sampled texts therefore never need truncating.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    expand_ranges,
    to_byte_buffer,
    mix64,
    build_struct_lists,
)
from mailsift.llm.crf import NUM_HASHED_FEATURES, LinearChainCRF, fit_crf
from mailsift.llm.frames import balanced_sample, map_texts, stored, select_texts
from mailsift.llm.words import LETTERS, Words, split_words
from mailsift.operators.skew import top_per_group

UNDETERMINED = "und"

# Mean number of words between source switches in the training text, and words per sequence.
SWITCH_WORDS = 24
SEQUENCE_WORDS = 64
# Approximate number of words per CRF training task.
WORDS_PER_SHARD = 100_000
# Keep the top KNOWN_WORDS words per language by document frequency. Those that occur in at least
# LEXICON_DOCUMENTS of the language's sampled documents form its lexicon.
KNOWN_WORDS = 20_000
LEXICON_DOCUMENTS = 3
# Keep each language's most frequent byte trigrams, up to this coverage of its known words.
COMMON_TRIGRAM_COVERAGE = 0.99

_SEGMENTS_TYPE = "array<struct<lang: string, start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, lang string, score double, segments {_SEGMENTS_TYPE}, familiarity double"
_BYTES_TIMES_LANGUAGES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier with `languages` as labels. `chain` is None if there are none.

    `trigrams` holds each language's common byte trigrams, encoded as integers.
    """

    languages: tuple[str, ...]
    chain: LinearChainCRF | None
    trigrams: tuple[np.ndarray, ...] = ()

    def identify(self, documents: DataFrame) -> DataFrame:
        """Map each (doc_id, text) to (doc_id, lang, score, segments, familiarity) with no shuffle.

        `lang` is the language with the largest expected fraction of the words, with ties broken
        alphabetically, and `score` is that fraction. `segments` lists runs of consecutive words
        with the same predicted language as (lang, start, end), using code point offsets.

        The CRF can only predict languages it was trained on. `familiarity` measures whether the
        text resembles any of them: it is the fraction of byte trigrams that are common in their
        word's predicted language.

        Null texts and texts without letters return `und` with zero scores and no segments, as do
        all texts if the model has no languages. Long texts are labelled as a single sequence
        without truncation. Rows are not deduplicated, rows with a null id are dropped, extra
        columns are ignored, and empty input produces no rows.
        """
        texts_df = select_texts(documents)
        if not self.languages:
            default_exprs = (
                f"cast(array() as {_SEGMENTS_TYPE}) as segments",
                "0d as familiarity",
            )
            return texts_df.selectExpr(
                "doc_id", f"'{UNDETERMINED}' as lang", "0d as score", *default_exprs
            )
        chunk_bytes = _BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return map_texts(texts_df, self._identify_chunk, _RESULT_SCHEMA, chunk_bytes)

    def _identify_chunk(self, chunk: pa.RecordBatch) -> list:
        texts = pc.if_else(
            pc.match_substring_regex(chunk["text"], r"\pL"), chunk["text"], ""
        )
        words = split_words(texts, LETTERS)
        marginals = self.chain.marginals(words.vocabulary, words.codes, words.bounds)
        doc_idx = parent_indices(words.bounds)
        lengths = np.diff(words.bounds)
        expected_counts = np.array(
            [
                np.bincount(doc_idx, label_probs, len(chunk))
                for label_probs in marginals.T
            ]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        doc_labels = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        score = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1)

        word_labels = marginals.argmax(axis=1)
        segment_bounds = np.flatnonzero(
            np.diff(doc_idx * len(label_names) + word_labels, prepend=-1, append=-1)
        )
        first_word = segment_bounds[:-1]
        last_word = segment_bounds[1:] - 1
        data, offsets = to_byte_buffer(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        doc_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                offsets[doc_idx[first_word]],
                words.starts[first_word],
                words.ends[last_word],
            )
        )
        segments = build_struct_lists(
            doc_idx[first_word],
            len(chunk),
            lang=label_names.take(word_labels[first_word]),
            start=start - doc_start,
            end=end - doc_start,
        )
        return [
            chunk["doc_id"],
            label_names.take(doc_labels),
            score,
            segments,
            self._familiar(words, word_labels),
        ]

    def _familiar(self, words: Words, word_labels: np.ndarray) -> np.ndarray:
        word_idx, trigrams = _trigrams(words.vocabulary)
        vocab_size = len(words.vocabulary)
        doc_idx = parent_indices(words.bounds)
        num_docs = len(words.bounds) - 1
        common_masks = (
            np.isin(trigrams, common, kind="table") for common in self.trigrams
        )
        common = np.array(
            [np.bincount(word_idx, mask, vocab_size) for mask in common_masks]
        )[word_labels, words.codes]
        totals = np.bincount(doc_idx, words.ends - words.starts, num_docs)
        return np.bincount(doc_idx, common, num_docs).clip(max=totals) / np.maximum(
            totals, 1
        )


def fit_language_model(documents: DataFrame, sample_size: int = 2000) -> LanguageModel:
    """Fit a language identifier on the (doc_id, text, lang) rows with a non-null `lang`.

    Training uses at most `sample_size` untruncated documents, balanced across languages where
    possible. Each document has a single label, so code-switched training text is synthesized by
    splitting documents into runs of words and randomly reordering the runs. Languages whose sampled
    documents contain no words are excluded.
    """
    labelled_df = documents.filter(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
    )
    labels_df = labelled_df.select("doc_id", F.col("lang").alias("label"))
    sample_df = balanced_sample(select_texts(labelled_df), labels_df, sample_size)
    schema = "doc_id bigint, label string, lot bigint, words array<string>"
    runs_df = stored(map_texts(sample_df, _split_into_runs, schema))

    doc_frequencies_df = (
        runs_df.select("label", "doc_id", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .agg(F.count_distinct("doc_id").alias("documents"))
    )
    top_words = top_per_group(
        stored(doc_frequencies_df),
        ["label"],
        [F.desc("documents"), "word"],
        KNOWN_WORDS,
    )
    top_words = top_words.toArrow()
    if not len(top_words):
        return LanguageModel((), None)
    languages = tuple(sorted(top_words["label"].unique().to_pylist()))
    words_by_language = [
        top_words.filter(pc.field("label") == language) for language in languages
    ]
    lexicon_filter = pc.field("documents") >= LEXICON_DOCUMENTS
    lexicons = [
        table.filter(lexicon_filter)["word"].combine_chunks()
        for table in words_by_language
    ]
    crf = _fit_averaged_crf(runs_df, languages, lexicons)
    return LanguageModel(
        languages, crf, tuple(map(_common_trigrams, words_by_language))
    )


def _split_into_runs(chunk: pa.RecordBatch) -> list:
    """Split texts into runs of words, each with a pseudorandom shard and sort key (`lot`).

    Split points and keys are deterministic: both come from hashing the doc id and word position.
    """
    words = split_words(pc.utf8_lower(chunk["text"]), LETTERS)
    doc_idx = parent_indices(words.bounds)
    lengths = np.diff(words.bounds)
    positions = expand_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    hashes = mix64(mix64(mix64(chunk["doc_id"].to_numpy())[doc_idx] + positions))
    starts = np.flatnonzero((positions == 0) | (hashes % SWITCH_WORDS == 0))
    bounds = np.append(starts, len(doc_idx)).astype(np.int32)
    doc_columns = (chunk[name].take(doc_idx[starts]) for name in ("doc_id", "label"))
    word_lists = pa.ListArray.from_arrays(bounds, words.vocabulary.take(words.codes))
    return [*doc_columns, mix64(hashes[starts]).view(np.int64), word_lists]


def _fit_averaged_crf(
    runs_df: DataFrame, languages: tuple[str, ...], lexicons: list
) -> LinearChainCRF:
    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(languages, lexicons, shard)

    num_shards = math.ceil(
        runs_df.agg(F.sum(F.size("words"))).first()[0] / WORDS_PER_SHARD
    )
    shard_weights_df = (
        runs_df.withColumn("share", F.pmod("lot", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "share")
        .groupBy("share")
        .applyInArrow(fit, "cell bigint, weight double")
    )
    weight_sums = shard_weights_df.groupBy("cell").sum("weight").toArrow()
    num_labels = len(languages)
    params = np.zeros((num_labels, NUM_HASHED_FEATURES + 2 * num_labels), np.float32)
    params.flat[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy() / num_shards
    return LinearChainCRF(params[:, :-num_labels], params[:, -num_labels:], lexicons)


def _fit_shard(languages: tuple[str, ...], lexicons: list, runs: pa.Table) -> pa.Table:
    """Fit a CRF on one shard and return its stacked weights and transitions as a sparse vector."""
    runs = runs.sort_by([("lot", "ascending"), ("label", "ascending")])
    word_lists = runs["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    labels = pc.index_in(runs["label"], pa.array(languages)).to_numpy()
    labels = labels[
        parent_indices(sizes_to_offsets(word_lists.value_lengths().to_numpy()))
    ]
    bounds = np.append(np.arange(0, len(labels), SEQUENCE_WORDS), len(labels))
    crf = fit_crf(words.dictionary, words.indices.to_numpy(), bounds, labels, lexicons)
    params = np.hstack([crf.weights, crf.transitions]).ravel()
    return pa.table({"cell": np.flatnonzero(params), "weight": params[params != 0]})


def _trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and centred trigram for each byte, zero-padded at word boundaries."""
    data, bounds = to_byte_buffer(pc.utf8_lower(vocabulary))
    current_bytes = data.astype(np.int32)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    prev_bytes[bounds[:-1]] = next_bytes[bounds[1:] - 1] = 0
    return parent_indices(bounds), prev_bytes << 16 | current_bytes << 8 | next_bytes


def _common_trigrams(known: pa.Table) -> np.ndarray:
    word_idx, trigrams = _trigrams(known["word"].combine_chunks())
    trigrams, inverse = np.unique(trigrams, return_inverse=True)
    counts = np.bincount(inverse, known["documents"].to_numpy()[word_idx])
    sorted_counts = np.sort(counts)[::-1]
    min_count = sorted_counts[
        np.searchsorted(
            np.cumsum(sorted_counts), COMMON_TRIGRAM_COVERAGE * counts.sum()
        )
    ]
    return trigrams[counts >= min_count]
