"""Redact personal data and the terms that could disclose it (Sánchez and Batet, 2016).

Masking an address is of little use if the surname next to it occurs with no other address. Each
protected entity e therefore has an information content (IC), and each co-occurring term t discloses
part of it, measured by pointwise mutual information (PMI):

    IC(e) = -log p(e)        PMI(e; t) = log p(e, t) / (p(e) p(t))

All three probabilities are relative document frequencies over the whole corpus. A term whose PMI
reaches a given fraction of IC(e) is truncated to its first characters if those disclose less, and
removed otherwise.

A word that occurs only once appears to disclose everything in its document, so the association must
also be statistically significant. A term must co-occur with its entity in non-duplicate documents
more often than expected by chance, after correcting for the number of terms tested. Only names that
appear in the address itself are exempt from this test.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import parent_indices, mix64
from mailsift.llm.bit_filter import BitFilter
from mailsift.llm.counting import count_in_texts
from mailsift.llm.frames import map_texts, stored, select_texts
from mailsift.llm.identifiers import (
    IDENTIFIER_PREFILTER,
    IDENTIFIER_KINDS,
    SECRET_PREFILTER,
    find_identifiers,
    find_adjacent_numbers,
    find_secrets,
)
from mailsift.llm.words import (
    ALPHANUMERIC,
    Words,
    document_frequencies,
    split_words,
    word_hashes,
)
from mailsift.operators.skew import lookup_join, materialize_with_stats

SPAN_KINDS = (
    *IDENTIFIER_KINDS,
    "numbers",
    "secret",
    "protected",
    "generalised",
    "removed",
)

_SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
_RESULT_SCHEMA = f"doc_id bigint, text string, spans array<struct<{_SPAN_FIELDS}>>"
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# Extracts the words in the local part of an email address.
_EMAIL_NAMES_EXPR = (
    "regexp_extract_all(regexp_extract(value, '^email:([^@]+)', 1), '[a-z]{3,}', 0)"
)
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class Policy:
    """Configures which entities are protected and how much a term may disclose about them.

    Identifiers are always protected, along with the `protected` words or phrases, such as names or
    diagnoses. A term co-occurs with an entity if a document contains both, at any distance.
    The term is redacted if it discloses at least `max_disclosure` of the entity's information
    content; 1 means it never occurs without the entity. This requires at least `min_support`
    such documents, and enough of them that the probability of a false positive among the entity's
    terms is at most `significance`.

    Duplicates and near-duplicates count as roughly one document. Documents with fewer than
    `copy_words` distinct words count individually, since people do write the same short note again.
    A generalised term keeps `stem_chars` characters, as in `902*` for a postal code.
    """

    protected: tuple[str, ...] = ()
    min_support: int = 2
    max_disclosure: float = 0.9
    stem_chars: int = 3
    significance: float = 0.05
    copy_words: int = 12


def sanitise_documents(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Sanitise each (doc_id, text) row and return (doc_id, text, spans).

    `spans` lists the replaced ranges as (kind, start, end) in code points of the input, sorted by
    start and then in `SPAN_KINDS` order. Each entity is replaced with a placeholder such as
    `[EMAIL]`, and overlapping spans share the first span's placeholder. A term that discloses an
    entity is replaced in every document containing that entity. Documents without entities are
    unchanged.

    Null text becomes an empty string with no spans, and very long texts are processed in full.
    Duplicate rows count as copies and get the same result. Rows without an id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents)
    features = map_texts(
        texts,
        partial(_extract_entity_document_features, policy),
        f"""doc_id bigint, text string, mentions array<struct<{_SPAN_FIELDS}>>,
        entities array<string>, terms array<string>, sketch array<bigint>""",
    )
    entity_docs = stored(features.withColumn("holder", F.monotonically_increasing_id()))
    unique_sketch = F.array_repeat("holder", _SKETCH_SIZE)
    entity_docs = entity_docs.withColumn("sketch", F.coalesce("sketch", unique_sketch))
    edits = _find_term_edits(texts, entity_docs, policy).groupBy("holder")
    edits = stored(
        edits.agg(F.collect_set(F.struct("term", "generalisable")).alias("edits"))
    )
    docs_with_edits = entity_docs.drop("entities", "terms", "sketch").join(
        edits, "holder", "left"
    )
    clean_docs = map_texts(
        texts,
        partial(_filter_entity_free_documents, policy),
        "doc_id bigint, text string",
    )
    redacted_docs = map_texts(
        docs_with_edits, partial(_redact_chunk, policy), _RESULT_SCHEMA
    )
    return redacted_docs.union(clean_docs.withColumn("spans", F.array()))


def _find_term_edits(
    texts: DataFrame, entity_docs: DataFrame, policy: Policy
) -> DataFrame:
    """Return (holder, term, generalisable) for each term disclosing an entity in its document."""
    n_docs = texts.count()
    mentions = entity_docs.selectExpr(
        "holder", "size(terms) size", "explode(entities) as value"
    )
    # Entities in the same set of documents are disclosed by the same terms, so they share one key.
    entities = mentions.groupBy("value").agg(
        F.bit_xor(F.xxhash64("holder")).alias("entity"),
        F.count("*").alias("with_entity"),
        F.max(F.struct("size", "holder"))["holder"].alias("largest"),
    )
    mentions = stored(lookup_join(mentions, entities, ["value"], salt_by=["holder"]))
    email_names = mentions.selectExpr(
        "holder", "with_entity", f"explode({_EMAIL_NAMES_EXPR}) as term"
    )
    recurring_entities = stored(_find_recurring_entities(mentions, entity_docs, policy))
    # A document's most frequent entity is the one that the most terms could disclose.
    max_entity_counts = recurring_entities.groupBy("holder").agg(
        F.max("with_entity").alias("with_entity")
    )
    terms = entity_docs.join(max_entity_counts, "holder").selectExpr(
        *max_entity_counts.columns, "explode(terms) as term"
    )
    term_filter = BitFilter(
        terms.select("term")
        .union(email_names.select("term"))
        .select(F.xxhash64("term"))
    )
    term_counts = count_in_texts(
        texts, partial(_count_terms, policy, term_filter), "term string"
    )
    term_counts = materialize_with_stats(
        term_counts.withColumnRenamed("count", "with_term")
    )

    # Co-occurrences cannot exceed the lower of the two frequencies, which prunes most terms.
    could_disclose = _exceeds_disclosure_threshold(
        policy, n_docs, F.least("with_entity", "with_term")
    )
    email_names, terms = (
        lookup_join(df, term_counts, ["term"], salt_by=["holder"]).filter(
            could_disclose
        )
        for df in (email_names, terms)
    )
    rare_terms = stored(
        terms.filter(F.col("with_term") >= policy.min_support).drop("with_entity")
    )
    pairs = stored(
        _build_entity_term_pairs(rare_terms, recurring_entities).filter(could_disclose)
    )
    risky_pairs = stored(_find_risky_pairs(pairs, rare_terms, policy, n_docs))
    return (
        lookup_join(pairs, risky_pairs, ["entity", "term"], salt_by=["holder"])
        .selectExpr(
            "explode(array(holder, largest)) as holder", "term", "generalisable"
        )
        .union(email_names.select("holder", "term", F.lit(False)))
    )


def _find_recurring_entities(
    mentions: DataFrame, entity_docs: DataFrame, policy: Policy
) -> DataFrame:
    """Return (entity, holder, with_entity, largest, weight) for entities with enough support.

    `weight` discounts near-duplicates. It is the reciprocal of the average number of the entity's
    documents that each one resembles, including itself, as estimated from their MinHash sketches.
    """
    candidates = mentions.filter(F.col("with_entity") >= policy.min_support).drop(
        "value", "size"
    )
    candidates = candidates.distinct()
    weights = (
        candidates.join(entity_docs.select("holder", "sketch"), "holder")
        .select("entity", F.posexplode("sketch"))
        .groupBy("entity", "pos", "col")
        .count()
        .groupBy("entity")
        .agg(F.expr("sum(count) / sum(pow(count, 2)) as weight"))
    )
    weighted = lookup_join(candidates, weights, ["entity"], salt_by=["holder"])
    return weighted.filter(
        F.round(F.col("weight") * F.col("with_entity")) >= policy.min_support
    )


def _build_entity_term_pairs(
    rare_terms: DataFrame, recurring_entities: DataFrame
) -> DataFrame:
    """Pair each entity with the rare terms in all of its documents except the `largest`.

    A recurring pair must also appear in another document, so the largest only needs checking for
    those pairs. This avoids cross joining an address directory's entities with its own terms.
    """
    return lookup_join(
        rare_terms,
        recurring_entities.filter("holder != largest"),
        ["holder"],
        salt_by=["term"],
    )


def _find_risky_pairs(
    pairs: DataFrame, rare_terms: DataFrame, policy: Policy, n_docs: int
) -> DataFrame:
    """Return (entity, term, generalisable) for each statistically significant disclosure."""
    largest_doc_lookup = rare_terms.selectExpr(
        "holder as largest", "term", "1 as there"
    )
    pair_counts = stored(
        pairs.groupBy("entity", "term", "with_entity", "with_term", "largest", "weight")
        .count()
        .join(largest_doc_lookup, ["largest", "term"], "left")
        .withColumn("together", F.col("count") + F.zeroifnull("there"))
    )
    hypothesis_counts = pair_counts.groupBy("entity").agg(F.count("*").alias("tried"))
    disclosing_pairs = pair_counts.filter(
        _exceeds_disclosure_threshold(policy, n_docs, F.col("together"))
    )
    stems = disclosing_pairs.selectExpr(
        "entity", "term as stem", "true as stem_discloses"
    )
    return (
        lookup_join(
            disclosing_pairs.filter(~F.col("term").endswith("*")),
            hypothesis_counts,
            ["entity"],
            ["term"],
        )
        .filter(F.round(F.col("weight") * F.col("together")) >= policy.min_support)
        .filter(
            _log_p_value_bound(n_docs) + F.log("tried") <= math.log(policy.significance)
        )
        .withColumn(
            "stem", F.concat(F.substring("term", 1, policy.stem_chars), F.lit("*"))
        )
        .join(stems, ["entity", "stem"], "left")
        .selectExpr(
            "entity",
            "term",
            f"stem_discloses is null and length(term) > {policy.stem_chars} as generalisable",
        )
    )


def _exceeds_disclosure_threshold(
    policy: Policy, n_docs: int, cooccurrences: Column
) -> Column:
    """Check whether a term reaches the disclosure threshold at the given co-occurrence count."""
    information_content = F.log(F.lit(n_docs) / F.col("with_entity"))
    pmi = information_content + F.log(cooccurrences / F.col("with_term"))
    return (pmi > 0) & (pmi >= policy.max_disclosure * information_content)


def _log_p_value_bound(n_docs: int) -> Column:
    """Return an upper bound on the log p-value of a pair's co-occurrences, given the first one.

    If r of the term's n other documents contain the entity, whose relative document frequency is q,
    the p-value is at most C(n, r) q^r.
    """
    n = F.col("with_term") - 1
    r = F.col("together") - 1
    log_binomial_bound = sum(
        F.when(k > 0, k * F.log(n / k)).otherwise(0) for k in (r, n - r)
    )
    log_q = F.log((F.col("with_entity") - 1) / max(n_docs - 1, 1))
    effective_cooccurrences = F.col("weight") * F.col("together") - 1
    return effective_cooccurrences * (F.try_divide(log_binomial_bound, r) + log_q)


def _extract_terms(
    policy: Policy, words: Words
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and stems, and each occurrence's document index and term index."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, policy.stem_chars
    ).dictionary_encode()
    wildcard_stems = pc.binary_join_element_wise(stems.dictionary, "*", "")
    terms = pa.concat_arrays([words.vocabulary, wildcard_stems])
    stem_codes = len(words.vocabulary) + stems.indices.to_numpy()[words.codes]
    return (
        terms,
        np.tile(parent_indices(words.bounds), 2),
        np.concatenate([words.codes, stem_codes]),
    )


def _count_terms(policy: Policy, wanted: BitFilter, chunk: pa.RecordBatch) -> list:
    """Compute the chunk's document frequency for each term or stem passing the `wanted` filter."""
    terms, doc_indices, codes = _extract_terms(
        policy, split_words(chunk["text"], ALPHANUMERIC)
    )
    term_mask = wanted.passes(word_hashes(terms))
    selected = np.flatnonzero(term_mask[codes])
    counts = document_frequencies(doc_indices[selected], codes[selected], len(terms))
    return [terms.filter(term_mask), counts[term_mask]]


def _compute_minhash_sketches(policy: Policy, words: Words) -> list[np.ndarray | None]:
    """Return a MinHash sketch of each text's three-word shingles, or None for a short text."""
    hashes = word_hashes(words.vocabulary)[words.codes].view(np.uint64)
    seeds = mix64(np.arange(_SKETCH_SIZE))

    def compute_sketch(doc_hashes: np.ndarray) -> np.ndarray | None:
        if len(np.unique(doc_hashes)) < max(policy.copy_words, 3):
            return None
        shingles = mix64(mix64(doc_hashes[:-2]) + doc_hashes[1:-1]) + doc_hashes[2:]
        return np.array([mix64(shingles ^ seed).min() for seed in seeds]).view(np.int64)

    return [
        compute_sketch(hashes[start:stop])
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]


def _find_entity_mentions(
    policy: Policy, chunk: pa.RecordBatch
) -> dict[int, list[tuple]]:
    """Map the index of each row containing entities to its (kind, start, end, value) mentions."""
    phrases = "|".join(
        map(re.escape, sorted(filter(None, policy.protected), key=len, reverse=True))
    )
    protected_pattern = re.compile(rf"(?<!\w)(?:{phrases})(?!\w)", re.IGNORECASE)
    may_have_entity = pc.match_substring_regex(
        chunk["text"], "" if phrases else IDENTIFIER_PREFILTER
    )
    may_have_secret = pc.match_substring_regex(chunk["text"], SECRET_PREFILTER)
    mentions_by_row = {}
    for row in np.flatnonzero(pc.or_(may_have_entity, may_have_secret)).tolist():
        text = chunk["text"][row].as_py()
        protected_matches = protected_pattern.finditer(text) if phrases else ()
        mentions = [*find_identifiers(text), *find_adjacent_numbers(text)]
        mentions += find_secrets(text) if may_have_secret[row].as_py() else ()
        mentions += [
            ("protected", *match.span(), match[0].lower())
            for match in protected_matches
        ]
        if mentions:
            mentions_by_row[row] = mentions
    return mentions_by_row


def _find_non_entity_terms(
    text: str, mentions: list[tuple]
) -> list[tuple[int, int, str]]:
    """Return (start, end, term) for each word that does not overlap an entity mention."""
    entity_mask = bytearray(len(text))
    for _, start, end, *_ in mentions:
        entity_mask[start:end] = b"\1" * (end - start)
    words = _TERM.finditer(text.encode().lower().decode())
    return [
        (*word.span(), word[0])
        for word in words
        if entity_mask.find(1, *word.span()) < 0
    ]


def _extract_entity_document_features(policy: Policy, chunk: pa.RecordBatch) -> list:
    """Return the rows containing entities, with their spans, distinct entities, terms and sketch.

    Terms inside entity mentions are included because the corpus-wide counts include them too.
    """
    mentions_by_row = _find_entity_mentions(policy, chunk)
    entity_docs = chunk.take(pa.array(list(mentions_by_row), pa.int64()))
    spans = [
        [mention[:3] for mention in mentions] for mentions in mentions_by_row.values()
    ]
    entities = [
        sorted({f"{kind}:{value}" for kind, *_, value in row_mentions})
        for row_mentions in mentions_by_row.values()
    ]
    words = split_words(entity_docs["text"], ALPHANUMERIC)
    terms, doc_indices, codes = _extract_terms(policy, words)
    doc_indices, codes = np.divmod(
        np.unique(doc_indices * len(terms) + codes), max(len(terms), 1)
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(entity_docs) + 1)).astype(
        np.int32
    )
    terms_by_doc = pa.ListArray.from_arrays(offsets, terms.take(codes))
    return [
        entity_docs["doc_id"],
        entity_docs["text"],
        spans,
        entities,
        terms_by_doc,
        _compute_minhash_sketches(policy, words),
    ]


def _filter_entity_free_documents(policy: Policy, chunk: pa.RecordBatch) -> list:
    clean_docs = chunk.filter(
        ~np.isin(np.arange(len(chunk)), list(_find_entity_mentions(policy, chunk)))
    )
    return clean_docs.columns


def _redact_chunk(policy: Policy, chunk: pa.RecordBatch) -> list:
    redacted = [
        _redact_text(
            policy,
            row["text"],
            [tuple(span.values()) for span in row["mentions"]],
            row["edits"],
        )
        for row in chunk.to_pylist()
    ]
    return [chunk["doc_id"], *map(list, zip(*redacted))]


def _redact_text(
    policy: Policy, text: str, spans: list[tuple], edits: list[dict] | None
) -> tuple:
    if edits:
        # If a term discloses several entities, removal takes precedence over generalisation.
        sorted_edits = sorted(edits, key=lambda edit: not edit["generalisable"])
        kind_by_term = {
            e["term"]: "generalised" if e["generalisable"] else "removed"
            for e in sorted_edits
        }
        terms = _find_non_entity_terms(text, spans)
        spans = spans + [
            (kind_by_term[term], start, end)
            for start, end, term in terms
            if term in kind_by_term
        ]
    spans = sorted(spans, key=lambda span: (span[1], SPAN_KINDS.index(span[0])))
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            stem = f"{text[start : start + policy.stem_chars]}*"
            parts += [
                text[cursor:start],
                stem if kind == "generalised" else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), spans
