"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples. Timestamps keep their time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_rows(result, expected):
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows, such as {repr(unexpected[:3]):.1500}\n"
            f"{len(missing)} missing rows, such as {repr(missing[:3]):.1500}"
        )


def get_file_mtimes(folder):
    """Return the modification time of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return a dict mapping text to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(
        collect_rows(df.select("text", column_fn(F.col("text")).alias("result")))
    )
