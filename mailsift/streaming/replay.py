"""Replay stored tables through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.storage import filesystem
from mailsift.storage.scratch import new_temp_path
from mailsift.streaming.runtime import read_landing_stream

NUM_BATCHES = 3


class Replay:
    """Stream a table's rows unchanged, batch by batch, through a dedicated landing folder.

    `batch_id` assigns each row to a zero-based batch. By default rows are assigned at random, so
    duplicates and late rows cross batch boundaries.
    """

    def __init__(self, df: DataFrame, table: str, batch_id: Column | None = None):
        self.spark = df.sparkSession
        self.folder = new_temp_path(self.spark, f"replay-{table}")
        batch_id = (
            F.floor(F.rand(seed=0) * NUM_BATCHES) if batch_id is None else batch_id
        )
        batched_df = df.withColumn("portion", batch_id)
        batched_df.write.partitionBy("portion").parquet(f"{self.folder}/due")
        self.stream = read_landing_stream(self.spark, f"{self.folder}/landed", table)

    def land(self, batch_id: int) -> None:
        """Move one batch's files into the landing folder for the stream to pick up."""
        staged_path = f"{self.folder}/due/portion={batch_id}"
        if filesystem.exists(self.spark, staged_path):
            filesystem.rename(
                self.spark, staged_path, f"{self.folder}/landed/{batch_id}"
            )


def run_replay(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Land each batch in turn, running the job from its checkpoint to completion each time."""
    for batch_id in range(NUM_BATCHES):
        for replay in replays:
            replay.land(batch_id)
        start_query().awaitTermination()
