"""Compare several DataFrames in one aggregation instead of a chain of outer joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(
    dfs_by_tag: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of all DataFrames, adding a `tag` column naming each row's source."""
    tagged = (
        df.select(*columns, F.lit(tag).alias("tag")) for tag, df in dfs_by_tag.items()
    )
    return reduce(DataFrame.union, tagged)
