"""Detect licence notices using a positional index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The index
stores the positions of each template's highest-weighted words. Index hits in a document vote for a
template start position, and only candidates supported by several postings are verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from mailsift.llm.arrays import parent_indices, expand_ranges, build_struct_lists
from mailsift.llm.frames import map_texts, select_texts
from mailsift.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from mailsift.llm.words import ALPHANUMERIC, document_frequencies, split_words

# A word may shift from its expected position by one for every WORDS_PER_SHIFT template words.
WORDS_PER_SHIFT = 6

_MATCH_TYPE = "struct<template: bigint, label: string, start: bigint, score: double>"
_WORDS_PER_BATCH = 1_000_000
_ROW_SPAN = 1 << 32


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids, with normalized IDF weights and key phrases as slices.

    Only the highest-weighted words (`indexed`) have postings. Their combined weight is high enough
    that a text can reach the minimum score only if its hits on them total at least `quorum`.
    """

    words: np.ndarray
    weights: np.ndarray
    phrases: list[slice]
    not_before: np.ndarray
    slack: int
    indexed: np.ndarray
    quorum: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = 0.75,
) -> DataFrame:
    """Scan each (doc_id, text) row for licence notices and return (doc_id, n_words, matches).

    Each match has a `template` index and `label`, a `start` word offset, and a `score`: the
    IDF-weighted fraction of template words found within the allowed shift. A match must reach
    `min_score` and contain every key phrase. Matches of a template with nearby starts are
    deduplicated by highest score, with ties broken by closest alignment. Words are runs of digits,
    letters and non-ASCII characters, and matching is case-insensitive for A-Z.

    Long texts are scanned without truncation.

    Null and empty texts have no words and no matches. Rows are not deduplicated, rows with a null
    id are dropped, extra columns are ignored, and empty input produces no rows.
    """
    texts_df = select_texts(documents)
    template_texts = pa.array(
        [f"{template.text} {template.not_before}" for template in templates]
    )
    vocabulary = split_words(template_texts, ALPHANUMERIC).vocabulary
    idf = _inverse_document_frequencies(texts_df, vocabulary)
    patterns = [
        _compile(template, vocabulary, idf, min_score) for template in templates
    ]
    labels = pa.array([template.label for template in templates])

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        word_ids, bounds = _encode_license_words(chunk["text"], vocabulary)
        match_rows = sorted(
            (row, start, template_idx, score)
            for template_idx, pattern, rows, starts in _find_candidates(
                patterns, word_ids, bounds
            )
            for row, start, score in _verify_candidates(
                pattern, word_ids, bounds, rows, starts, min_score
            )
        )
        row, start, template_idx, score = np.array(match_rows).reshape(-1, 4).T
        template_idx = template_idx.astype(np.int64)
        matches = build_struct_lists(
            row,
            len(chunk),
            template=template_idx,
            label=labels.take(template_idx),
            start=start.astype(np.int64),
            score=score,
        )
        return [chunk["doc_id"], np.diff(bounds), matches]

    return map_texts(
        texts_df,
        scan_chunk,
        f"doc_id bigint, n_words bigint, matches array<{_MATCH_TYPE}>",
    )


def _encode_license_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's licence vocabulary id (-1 if absent) and the text boundary offsets."""
    words = split_words(texts, ALPHANUMERIC)
    ids = pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
    return ids[words.codes], words.bounds


def _count_documents(vocabulary: pa.Array, chunk: pa.RecordBatch) -> list:
    """Count documents per word. The sentinel id `len(vocabulary)` holds the document total."""
    word_ids, bounds = _encode_license_words(chunk["text"], vocabulary)
    in_vocabulary = word_ids >= 0
    counts = document_frequencies(
        parent_indices(bounds)[in_vocabulary], word_ids[in_vocabulary], len(vocabulary)
    )
    return [np.arange(len(vocabulary) + 1), np.append(counts, len(chunk))]


def _inverse_document_frequencies(
    texts_df: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    partial_counts_df = map_texts(
        texts_df, partial(_count_documents, vocabulary), "word bigint, count bigint"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, count in partial_counts_df.groupBy("word").sum("count").collect():
        counts[word_id] = count
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


def _compile(
    template: Template, vocabulary: pa.Array, idf: np.ndarray, min_score: float
) -> _CompiledTemplate:
    texts = [
        template.text,
        template.not_before,
        *(template.key_phrases or [template.text]),
    ]
    ids, bounds = _encode_license_words(pa.array(texts), vocabulary)
    word_ids, not_before, *key_phrases = np.split(ids, bounds[1:-1])
    phrase_spans = []
    for phrase in key_phrases:
        spans = (slice(start, start + len(phrase)) for start in range(len(word_ids)))
        span = next(
            (span for span in spans if np.array_equal(word_ids[span], phrase)), None
        )
        if not len(phrase) or span is None:
            raise ValueError(
                f"a key phrase of {template.label} is not part of its text"
            )
        phrase_spans.append(span)

    weights = idf[word_ids] / idf[word_ids].sum()
    max_missing_weight = 1 - min_score if template.key_phrases else 0
    sort_idx = np.argsort(-weights, kind="stable")
    indexed = sort_idx[
        : np.searchsorted(np.cumsum(weights[sort_idx]), 2 * max_missing_weight) + 2
    ]
    max_shift = len(word_ids) // WORDS_PER_SHIFT if template.key_phrases else 0
    min_hit_weight = weights[indexed].sum() - max_missing_weight
    return _CompiledTemplate(
        word_ids, weights, phrase_spans, not_before, max_shift, indexed, min_hit_weight
    )


def _find_candidates(
    patterns: list[_CompiledTemplate], word_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield each pattern's candidate rows and starts, where the weighted hits reach `quorum`."""
    indexed_word_ids = np.concatenate(
        [pattern.words[pattern.indexed] for pattern in patterns]
    )
    hits = np.flatnonzero(np.isin(word_ids, indexed_word_ids))
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    rows = np.searchsorted(bounds, hits, "right") - 1
    hit_word_ids = word_ids[hits]
    hit_positions = rows * _ROW_SPAN + hits - bounds[rows]
    for template_idx, pattern in enumerate(patterns):
        postings = [
            hit_positions[slice(*np.searchsorted(hit_word_ids, [word_id, word_id + 1]))]
            - position
            for position, word_id in zip(
                pattern.indexed, pattern.words[pattern.indexed]
            )
        ]
        starts = np.unique(np.concatenate(postings))
        starts = np.unique(
            expand_ranges(
                starts - pattern.slack, np.full(len(starts), 2 * pattern.slack + 1)
            )
        )
        votes = np.zeros(len(starts))
        for weight, posting_list in zip(pattern.weights[pattern.indexed], postings):
            left, right = np.searchsorted(
                posting_list, [starts - pattern.slack, starts + pattern.slack + 1]
            )
            votes += weight * (right > left)
        if len(starts := starts[votes >= pattern.quorum - 1e-9]):
            candidate_rows = (starts + _ROW_SPAN // 2) // _ROW_SPAN
            yield template_idx, pattern, candidate_rows, starts - candidate_rows * _ROW_SPAN


def _verify_candidates(
    pattern: _CompiledTemplate,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    min_score: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield (row, start, score) for candidates that have every key phrase and reach `min_score`."""
    num_words = len(pattern.words)
    max_shift = pattern.slack
    verified = []
    num_batches = len(rows) * num_words * (2 * max_shift + 1) // _WORDS_PER_BATCH + 1
    for row, start in zip(
        np.array_split(rows, num_batches), np.array_split(starts, num_batches)
    ):
        positions = (bounds[row] + start - max_shift)[:, None] + np.arange(
            num_words + 2 * max_shift
        )
        in_bounds = (positions >= bounds[row, None]) & (
            positions < bounds[row + 1, None]
        )
        region = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        match_mask = sliding_window_view(region, num_words, axis=1) == pattern.words
        score = np.round(match_mask.any(axis=1) @ pattern.weights, 9)
        alignment_score = np.round(match_mask[:, max_shift] @ pattern.weights, 9)
        end = bounds[row] + start + num_words
        next_word_ids = np.where(
            end < bounds[row + 1], word_ids.take(end, mode="clip"), -1
        )
        is_valid = (score >= min_score) & ~np.isin(next_word_ids, pattern.not_before)
        for phrase in pattern.phrases:
            is_valid &= match_mask[:, :, phrase].all(axis=2).any(axis=1)
        verified += zip(
            *(
                column[is_valid].tolist()
                for column in (-score, -alignment_score, row, start)
            )
        )

    emitted = set()
    for negated_score, _, row, start in sorted(verified):
        if emitted.isdisjoint(
            (row, nearby_start)
            for nearby_start in range(start - 2 * max_shift, start + 2 * max_shift + 1)
        ):
            emitted.add((row, start))
            yield row, max(start, 0), -negated_score
