"""Let bindings and memoization for column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often or where `body` uses it."""
    return F.transform(F.array(value), body)[0]


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder, keyed by SparkContext and arguments.

    Building a large expression takes hundreds of JVM calls, and a recurring job needs the same
    expressions for every batch.
    """

    @lru_cache(maxsize=32)
    def cached_build(_context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
