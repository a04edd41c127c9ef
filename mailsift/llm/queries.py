"""Queries that run each operator over its full table, as functions of (spark, data_dir).

When an operator returns texts or lists, the query reports their sizes and digests, which are easy
to compare between runs. Rows that a query marks as `held_out` are excluded from model training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import bpe, byte_bpe
from mailsift.llm.decontamination import find_leaks
from mailsift.llm.embedding_dedup import find_embedding_duplicates
from mailsift.llm.identifiers import IDENTIFIER_KINDS
from mailsift.llm.katz import fit_and_score
from mailsift.llm.language import fit_language_model
from mailsift.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from mailsift.llm.licenses import scan_licenses
from mailsift.llm.pii import sanitise_documents
from mailsift.llm.quality import fit_quality_model
from mailsift.llm.repeats import remove_repeats, repeat_groups
from mailsift.llm.simhash import simhash_duplicates
from mailsift.llm.tables import (
    load_corpus_ranks,
    read_corpus_table,
    load_corpus_vocabulary,
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors within each label that are linked by cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences. The `base` columns cover licence name matches only."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, LICENSE_NAMES + LICENSE_NOTICES)
    name_matches = F.filter(
        "matches", lambda match: match.template < len(LICENSE_NAMES)
    )
    return scanned.withColumn("base", name_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "array_min(base.start) as first_word",
        "array_max(base.start) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') as labels",
        "coalesce(array_max(matches.score), 0d) as score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of a good label, training on two thirds of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=3)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = F.expr("int(score >= 0.5) as predicted")
    return model.score(documents).select(
        "doc_id", held_out, "score", predicted, "margin"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram back-off model trained on four fifths of the corpus."""
    held_out = _is_held_out(1, of=5)
    _, scores = fit_and_score(
        read_corpus_table(spark, data_dir, "documents"), learn=~held_out
    )
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        F.expr("pow(10, -score / n_tokens) as perplexity"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by a Hamming distance of at most 3."""
    groups = simhash_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's identifiers (`base`) and the terms that would disclose them."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into token ids and decode them back to text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, load_corpus_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(text, 256) as decoded_sha256",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document using a multilingual tokenizer's merge ranks, then decode the ids."""
    ranks = load_corpus_ranks()
    encoded = byte_bpe.encode(read_corpus_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(byte_bpe.pack_ids(F.col("ids"), ranks), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, x) for x in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) as n_items",
        "coalesce(array_max(leaks.score), 0d) as score",
        "array_join(transform(leaks, x -> concat_ws(':', x.item_id, x.start, x.end)), ',') leaks",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    return (
        fit_language_model(documents.filter(~held_out))
        .identify(documents)
        .select(
            "doc_id",
            held_out,
            F.col("lang").alias("lang_pred"),
            "score",
            F.expr("bigint(size(segments)) as n_segments"),
        )
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def repeated_passage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List maximal repeats of at least 100 bytes with all occurrences, to inspect shared text."""
    return repeat_groups(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(remainder: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == remainder).alias("held_out")
