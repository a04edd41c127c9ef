"""Partitioned Parquet datasets compatible with any Parquet reader.

Inserts use Spark's append mode and updates use dynamic partition overwrite, so the cost of an
update scales with the affected partitions. Only one job may write to a dataset at a time.

Spark does not overwrite multiple partitions atomically. New rows are therefore staged first, and
if a job is interrupted, the next write replays the overwrite from the staged data.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.functions.clock import to_office_date
from mailsift.operators.skew import materialize_with_stats
from mailsift.storage import filesystem

SMALL_FILE_BYTES = 16 << 20

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitions are identified by relative path, such as "store=archive/day=2025-10-08".
Partitions = Collection[str]


def partition_by_day(timestamp_col: str) -> dict[str, Column]:
    """Partition by date in the office time zone."""
    return {"day": to_office_date(timestamp_col)}


def partition_by_columns(*names: str) -> dict[str, Column]:
    """Partition by the given columns, or use a single partition if none are given."""
    return {name: F.col(name) for name in names} or {"part": F.lit(0)}


class Dataset:
    """A Parquet dataset with a declared schema and a unique, non-null `key`.

    `partitioning` maps each partition column to the expression that derives it. Partition values
    must be dates, numbers or plain words. An unpartitioned dataset is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partitioning: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partitioning = dict(partitioning or {})
        self._note = f"{path}/_rewrite.json"

    def exists(self) -> bool:
        """Return whether any rows have ever been written."""
        return filesystem.exists(self.spark, self.path) and (
            any(filesystem.iter_files(self.spark, self.path))
            or filesystem.exists(self.spark, self._note)
        )

    def partitions(self) -> list[str]:
        """Return all partitions without listing their files."""
        pattern = "/".join(f"{name}=*" for name in self.partitioning)
        pending_partitions = filesystem.read_json_metadata(self.spark, self._note).get(
            "partitions", []
        )
        return sorted(
            {
                *filesystem.glob_paths(self.spark, self.path, pattern),
                *pending_partitions,
            }
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths for the rows in `df`."""
        return [
            partition for (partition,) in df.select(self._folder).distinct().collect()
        ]

    def days_between(self, start_date: str, end_date: str = "9999-12-31") -> list[str]:
        """Return partitions in an inclusive ISO date range. The last partition column must be a date."""
        return [
            name
            for name in self.partitions()
            if start_date <= name.rpartition("=")[2] <= end_date
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole dataset, or only the given partitions without listing any others."""
        if not (manifest := filesystem.read_json_metadata(self.spark, self._note)):
            return self._scan(partitions).select(*self.schema.names)
        requested_partitions = set(
            self.partitions() if partitions is None else partitions
        )
        unchanged_df = self._scan(
            requested_partitions - set(manifest["partitions"])
        ).select(*self.schema.names)
        return unchanged_df.union(
            self._staged(manifest).filter(self._folder.isin(*requested_partitions))
        )

    def append(self, df: DataFrame, pre_partitioned: bool = False) -> list[str]:
        """Append rows whose keys are known to be new and return the partitions written to.

        Rows are rebalanced by partition to reduce the file count, unless `pre_partitioned` is set.
        """
        df = self._conformed(df).withColumns(self.partitioning)
        observation = Observation()
        df = (df if pre_partitioned else self._rebalanced(df)).observe(
            observation, self._folders
        )
        self.finish_rewrite()
        df.write.parquet(self.path, mode="append", partitionBy=list(self.partitioning))
        return observation.get["folders"].split()

    def insert_new(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Insert rows whose keys do not exist yet, checking only `partitions` if given."""
        if self.exists():
            df = df.join(self.read(partitions).select(*self.key), self.key, "left_anti")
        self.append(df)

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """Upsert rows by key within the affected partitions and return the upserted rows.

        Existing rows listed in `instead_of` are deleted in the same operation, which lets a row
        move between partitions. They need only the key and the columns used for partitioning.
        """
        changes = self._conformed(df).withColumn("_added", F.lit(True))
        if instead_of is not None:
            changes = changes.unionByName(instead_of, allowMissingColumns=True)
        changes = materialize_with_stats(changes, self._folders)
        upserted_df = changes.rows.filter("_added").select(*self.schema.names)
        if changes.count:
            affected_partitions = changes.figures[0].split()
            unchanged_df = self.read(affected_partitions).join(
                changes.for_join(*self.key), self.key, "left_anti"
            )
            self.rewrite(affected_partitions, unchanged_df.unionByName(upserted_df))
        return upserted_df

    def delete(self, condition: Column) -> None:
        """Delete rows matching `condition` by rewriting the partitions that contain them."""
        self.finish_rewrite()
        if affected_partitions := self.partitions_of(self.read().filter(condition)):
            self.rewrite(
                affected_partitions,
                self.read(affected_partitions).filter(~condition.eqNullSafe(True)),
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`."""
        self.rewrite(self.partitions(), df)

    def compact(self) -> None:
        """Compact partitions that contain multiple small files."""
        self.finish_rewrite()
        if not self.exists():
            return
        small_file_rows = self._scan(None).filter(
            F.col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        file_counts = small_file_rows.groupBy(self._folder).agg(
            F.count_distinct("_metadata.file_path")
        )
        if fragmented_partitions := [
            partition for partition, count in file_counts.collect() if count > 1
        ]:
            self.rewrite(fragmented_partitions, self.read(fragmented_partitions))

    def rewrite(self, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite the given partitions, and any others present in `df`, with the rows of `df`.

        Spark overwrites only the partitions it writes to, so a partition that becomes empty gets
        a single all-null placeholder row, which `read` filters out.
        """
        if not self.partitioning:
            raise ValueError(
                f"{self.path} has no partitions, so its rows cannot be changed"
            )
        self.finish_rewrite()
        if not self._present(partitions):
            self.append(df)
            return
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        observation = Observation()
        self._conformed(df).observe(observation, self._folders).write.parquet(
            f"{self.path}/{staging_dir}"
        )
        staged_partitions = set(observation.get["folders"].split())
        affected_partitions = sorted({*partitions, *staged_partitions})
        empty_partitions = sorted({*partitions} - staged_partitions)
        manifest = {
            "staged": staging_dir,
            "partitions": affected_partitions,
            "emptied": empty_partitions,
        }
        filesystem.write_json_metadata(self.spark, self._note, manifest)
        self.finish_rewrite()
        filesystem.remove_temp_folder(self.spark, f"{self.path}/{staging_dir}")

    def finish_rewrite(self) -> None:
        """Apply any pending overwrite recorded in the manifest. Called before every write."""
        if manifest := filesystem.read_json_metadata(self.spark, self._note):
            self._overwrite(
                self._staged(manifest).withColumns(self.partitioning),
                manifest["emptied"],
            )
            filesystem.write_json_metadata(self.spark, self._note, {})

    def _overwrite(self, df: DataFrame, empty_partitions: list[str]) -> None:
        if empty_partitions:
            partition_df = self.spark.sql(
                "select explode(split(?, ' ')) as folder", [" ".join(empty_partitions)]
            )
            values = F.str_to_map("folder", F.lit("/"), F.lit("="))
            partition_cols = (
                F.nullif(values[name], F.lit(_NULL_PARTITION))
                .cast(df.schema[name].dataType)
                .alias(name)
                for name in self.partitioning
            )
            df = df.unionByName(
                partition_df.select(*partition_cols), allowMissingColumns=True
            )
        writer = self._rebalanced(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partitioning))

    def _scan(self, partitions: Partitions | None) -> DataFrame:
        if not (paths := self._present([""] if partitions is None else partitions)):
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(filesystem.literal, paths)).filter(
            F.isnotnull(self.key[0])
        )

    def _present(self, partitions: Partitions) -> list[str]:
        return filesystem.list_existing_paths(self.spark, self.path, sorted(partitions))

    def _staged(self, manifest: dict) -> DataFrame:
        staging_path = filesystem.literal(f"{self.path}/{manifest['staged']}")
        return self.spark.read.schema(self.schema).parquet(staging_path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema.toNullable())

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Unlike `repartition`, this lets Spark split a skewed partition across multiple tasks.
        return df.hint("rebalance", *self.partitioning) if self.partitioning else df

    @cached_property
    def _folder(self) -> Column:
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, value in self.partitioning.items()
        )
        return F.concat_ws("/", *path_segments)

    @cached_property
    def _folders(self) -> Column:
        return F.concat_ws(" ", F.collect_set(self._folder)).alias("folders")
