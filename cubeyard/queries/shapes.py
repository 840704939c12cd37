"""Align the key columns of query results with the schema of the stored cells."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cubeyard.model import MORE_CATEGORIES
from cubeyard.store import Store


def addressed_as_stored(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to drop ``more_cats`` from its result if the stored cells lack that column."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        result = query(spark, data_dir, *args, **kwargs)
        has_more_categories = Store.open(spark, data_dir).has_more_categories
        return result if has_more_categories else result.drop(MORE_CATEGORIES)

    return wrapper
