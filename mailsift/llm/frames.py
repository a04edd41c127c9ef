"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsift.llm.arrays import chunk_slices, to_byte_buffer
from mailsift.operators.skew import (
    MeasuredFrame,
    lookup_join,
    materialize_with_stats,
    top_per_group,
)
from mailsift.storage import filesystem
from mailsift.storage.scratch import new_temp_path, releasing_shuffles, temporary_folder

CHUNK_BYTES = 4 << 20
MAX_LOOKUP_BROADCAST_BYTES = 2 << 20


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (doc_id, text), dropping null ids and replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    return valid_docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    Upstream shuffle files are released immediately. Otherwise a multi-stage job would keep all of
    its shuffle files on disk until the next garbage collection.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "corpus")
    with releasing_shuffles(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(filesystem.literal(path))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stored`, for large intermediate results that are only read inside the `with` block."""
    with temporary_folder(rows.sparkSession, "corpus") as path:
        yield stored(rows, path)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    on: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join materialized rows to a lookup table, for jobs with dozens of such joins.

    Each broadcast takes several times its data size in driver memory and is held until garbage
    collection, so only very small lookups are broadcast. Larger ones are materialized and use a
    sort-merge join, which lets adaptive query execution split skewed keys across tasks.
    """
    measured = (
        lookup
        if isinstance(lookup, MeasuredFrame)
        else materialize_with_stats(lookup, store=stored)
    )
    should_broadcast = measured.is_small and measured.size <= MAX_LOOKUP_BROADCAST_BYTES
    return rows.join(
        measured.rows.hint("broadcast" if should_broadcast else "merge"), on, how
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows. `func` must return the columns of `schema`.

    Each chunk holds at most `chunk_bytes` of `text`, or a single oversized text. This bounds the
    memory used by the function's temporary arrays.
    """
    output_schema = arrow_schema(schema)

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(to_byte_buffer(batch["text"])[1], chunk_bytes):
                yield pa.record_batch(list(func(batch[chunk])), schema=output_schema)
        # Python workers are reused and would otherwise retain each operator's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_chunks, schema)


def map_rows(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to one row at a time, for rows that each hold a whole block of data."""

    def process_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch.slice(i, 1)) for i in range(len(batch)))

    return rows.mapInArrow(process_rows, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Apply `func` to chunks of complete groups, passing the group offsets within each chunk.

    Unlike `applyInArrow`, this handles thousands of small groups per call. Keys must not be null,
    and the caller is responsible for bounding the group size.
    """
    output_schema = arrow_schema(schema)

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_complete_groups(batches, keys):
            bounds = _group_offsets(batch, keys)
            for groups in chunk_slices(bounds, chunk_rows):
                offsets = bounds[groups.start : groups.stop + 1]
                columns = func(batch[offsets[0] : offsets[-1]], offsets - offsets[0])
                yield pa.record_batch(list(columns), schema=output_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_chunks, schema)
    )


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_boundary = np.ones(len(batch) + 1, bool)
    is_boundary[1:-1] = np.any(
        [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
    )
    return np.flatnonzero(is_boundary)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = _group_offsets(rows, keys)[-2]
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def balanced_sample(texts: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` (doc_id, text, label, position) rows, round-robin across labels.

    `labels` holds (doc_id, label). Sampling uses a hash of the id, so it is deterministic, and
    `position` is the 1-based rank within each label. Only ids are shuffled to select the sample.
    """
    labels = labels.distinct()
    max_per_label = (sample_size + 1) // 2
    id_hash = F.xxhash64("doc_id")
    # Only a label's lowest hashes can be selected, so prefilter before the ranking shuffle.
    with_counts = lookup_join(
        labels, labels.groupBy("label").count(), ["label"], salt_by=["doc_id"]
    )
    candidates = with_counts.where(
        (id_hash / 2.0**64 + 0.5) * F.col("count") <= 2 * max_per_label + 50
    ).drop("count")
    ranked = top_per_group(candidates, ["label"], [id_hash, "doc_id"], max_per_label)
    sampled_ids = ranked.orderBy("position", "label").limit(sample_size)
    return texts.join(F.broadcast(sampled_ids), "doc_id").dropDuplicates(
        ["doc_id", "label"]
    )
