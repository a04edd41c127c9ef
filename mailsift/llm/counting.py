"""Corpus-wide frequency counts with map-side aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import chunk_slices, to_byte_buffer
from mailsift.llm.frames import CHUNK_BYTES, arrow_schema

_KEYS_PER_TASK = 200_000


def count_in_texts(
    texts: DataFrame, count_chunk: Callable[[pa.RecordBatch], Sequence], key_ddl: str
) -> DataFrame:
    """Return the total `count` per key. `key_ddl` defines the key column, e.g. "word string".

    `count_chunk` returns the keys and their counts for a chunk of rows. Each task pre-aggregates
    these before passing them to Spark, so a frequent key produces one row per task, not per chunk.
    """
    schema = f"{key_ddl}, count bigint"
    pa_schema = arrow_schema(schema)
    key_col = pa_schema.names[0]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa_schema.empty_table()
        for batch in batches:
            for chunk in chunk_slices(to_byte_buffer(batch["text"])[1], CHUNK_BYTES):
                counts = pa.table(list(count_chunk(batch[chunk])), schema=pa_schema)
                grouped = pa.concat_tables([totals, counts]).group_by(
                    key_col, use_threads=False
                )
                totals = grouped.aggregate([("count", "sum")]).rename_columns(
                    pa_schema.names
                )
                if len(totals) > _KEYS_PER_TASK:
                    yield from totals.to_batches()
                    totals = pa_schema.empty_table()
        yield from totals.to_batches()

    return (
        texts.mapInArrow(count_partition, schema)
        .groupBy(key_col)
        .agg(F.sum("count").alias("count"))
    )
