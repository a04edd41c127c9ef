"""Corpus pipeline that converts raw documents to token ids for training.

Each stage is a function of (spark, docs, data_dir). It processes the full output of the previous
stage, and all but the last preserve the columns of `docs`. In every stage, texts are never
truncated, extra columns have no effect regardless of their names, rows with a null `doc_id` are
dropped, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import bpe
from mailsift.llm.decontamination import find_leaks
from mailsift.llm.frames import stored
from mailsift.llm.language import UNDETERMINED, fit_language_model
from mailsift.llm.pii import sanitise_documents
from mailsift.llm.simhash import simhash_duplicates
from mailsift.llm.tables import read_corpus_table, load_corpus_vocabulary
from mailsift.operators.skew import materialize_with_stats

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5
# Minimum fraction of a document's character n-grams that must be common in the trained languages.
MIN_FAMILIARITY = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Several copies of a batch are held off-heap at once, and Spark's default is 64 MB. The
    setting is not restored, because a stage's result is evaluated lazily after the stage returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES, None) is None:
            spark.conf.set(_BATCH_BYTES, "3m")
        return stage(spark, docs, data_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no dominant language or do not resemble any trained language.

    The model is fitted on the documents that have a `lang` and classifies each document by its
    full text only. If none has a `lang`, no language filter is applied. Texts without letters are
    dropped, including null and empty ones. An even tie between two languages is kept, duplicate
    rows are kept or dropped together, and extra columns pass through.
    """
    model = fit_language_model(docs)
    is_unknown = (F.col("lang") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SHARE)
    is_unknown |= F.col("familiarity") < MIN_FAMILIARITY
    return _exclude_rejected(
        docs, model.identify(docs).filter(is_unknown & F.lit(bool(model.languages)))
    )


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with each group's smallest id.

    Fingerprints cover the full text. Null and empty texts form one group. Extra columns pass through.
    """
    groups = stored(simhash_duplicates(docs))
    retained_docs = _exclude_rejected(docs, groups.filter("not kept"))
    duplicate_ids = materialize_with_stats(
        groups.filter("kept").groupBy("doc_id").count().filter("count > 1")
    )
    unique_docs, duplicate_docs = (
        retained_docs.join(duplicate_ids.for_join("doc_id"), "doc_id", how)
        for how in ("anti", "semi")
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id"])).select(
        *_columns(docs)
    )


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a `benchmark` table item anywhere in their text.

    Null and empty texts are kept. A score equal to the threshold counts as contamination,
    duplicate rows are kept or dropped together, and extra columns pass through.
    """
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return _exclude_rejected(docs, leaks.filter("contaminated"))


@_with_arrow_batch_limit
def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask identifiers, secrets and the terms that disclose them, and update `n_chars`.

    The full text is searched. Texts without PII, including nulls, are unchanged. Tied or
    overlapping spans share a placeholder. Duplicate rows and extra columns are preserved.
    """
    masked = (
        sanitise_documents(docs).filter("size(spans) > 0").dropDuplicates(["doc_id"])
    )
    masked = stored(masked.select("doc_id", "text"))
    masked_ids = materialize_with_stats(masked.select("doc_id"))
    pii_docs = docs.join(masked_ids.for_join(), "doc_id", "semi")
    updates = {"text": masked.text, "n_chars": F.length(masked.text).cast("bigint")}
    updated_docs = pii_docs.join(masked, pii_docs.doc_id == masked.doc_id).select(
        *(
            updates.get(name, column).alias(name)
            for name, column in zip(docs.columns, _columns(docs))
        )
    )
    unchanged_docs = docs.filter("doc_id is not null").join(
        masked_ids.for_join(), "doc_id", "anti"
    )
    return updated_docs.unionByName(unchanged_docs)


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each text into (doc_id, ids, text, n_tokens), where `text` is decoded from `ids`.

    Null and empty texts have no ids, and no text is truncated. Tied merges are applied leftmost
    first. Duplicate rows are each encoded, and other columns are dropped.
    """
    decoded = bpe.round_trip(docs, load_corpus_vocabulary())
    return decoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def _columns(docs: DataFrame) -> list:
    return [docs[index] for index in range(len(docs.columns))]


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop null and rejected ids. Texts are shuffled only if the ids are too many to broadcast."""
    rejected_ids = materialize_with_stats(rejected.select("doc_id")).for_join()
    return (
        docs.filter("doc_id is not null")
        .join(rejected_ids, "doc_id", "anti")
        .select(*_columns(docs))
    )
