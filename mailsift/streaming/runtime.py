"""Helpers for reading landing folders as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailsift.sources.tables import SCHEMAS
from mailsift.storage import filesystem
from mailsift.storage.mail_store import Delivery
from mailsift.storage.scratch import releasing_scratch

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Trigger:
    """Checkpoint location and trigger interval of a streaming job.

    If `every` is set, e.g. to "1 minute", the job keeps running at that interval. Otherwise it
    processes the available data and stops, which suits an external scheduler.
    """

    checkpoint: str
    every: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this checkpoint location and trigger."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _stream_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, which must be idempotent.

        Intermediate results are deleted after each batch.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with releasing_scratch(batch_df.sparkSession):
                handler(batch_df)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer)


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files under a landing folder, using the table's declared schema."""
    filesystem.make_folder(spark, folder)
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    ).parquet(folder)


def get_current_batch(spark: SparkSession) -> Delivery:
    """Return the query and batch IDs in a `for_each_batch` handler. Both survive a restart."""
    get_property = spark.sparkContext.getLocalProperty
    return Delivery(
        get_property("sql.streaming.queryId"),
        int(get_property("streaming.sql.batchId")),
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup.

    State grows with mail volume, so it is kept on disk in RocksDB instead of on the executor heap.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
