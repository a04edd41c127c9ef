"""Keep Python worker memory usage independent of the number of rows in a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

SMALL_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches for actions in this context, unless the session already sets a size.

    By default, batches grow with the task's input up to 64 MB, and a worker receives the next batch
    before releasing the previous one. A single row is never split, regardless of its size.
    """
    if was_unset := spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield batches, releasing unused memory to the OS before each one and after the last.

    Allocators retain freed memory, and workers are reused across stages. Without this, every worker
    would eventually hold the peak memory of the largest stage.
    """

    def release_memory() -> None:
        # PyArrow only releases the active pool, whichever is called. Batches use the system pool.
        for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
            pa.set_memory_pool(pool)
            pool.release_unused()

    for batch in batches:
        release_memory()
        yield batch
        del batch
    release_memory()
