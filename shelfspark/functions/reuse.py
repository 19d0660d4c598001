"""Memoization of column expressions.

Building a column takes many JVM calls, which on small tables cost as much as the query itself.
"""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql.utils import get_active_spark_context

Builder = TypeVar("Builder", bound=Callable)


def built_once(build: Builder) -> Builder:
    """Memoize the columns returned by ``build`` per SparkContext. Arguments must be plain, hashable values."""

    @lru_cache
    def cached_build(spark_context: object, *args: object, **kwargs: object) -> object:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> object:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
