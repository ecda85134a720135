"""Helpers for delimited string columns such as genres, countries and directors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    size,
    split,
    transform,
)

LIST_DELIMITER = "/"


def split_list(col: Column | str, delimiter: str = LIST_DELIMITER) -> Column:
    """Split a delimited string without trimming, keeping empty and duplicate items."""
    escaped_delimiter = "".join(
        char if char.isalnum() else "\\" + char for char in delimiter
    )
    return split(col, escaped_delimiter)


def split_distinct(col: Column | str, delimiter: str = LIST_DELIMITER) -> Column:
    """Split into distinct, non-empty, untrimmed items. Null input returns an empty array."""
    distinct_items = array_distinct(array_remove(split_list(col, delimiter), ""))
    return coalesce(distinct_items, array())


def prefix_items(items: Column, prefix: str) -> Column:
    """Prepend ``prefix`` to each item so that arrays can be combined without collisions."""
    return transform(items, lambda item: concat(lit(prefix), item))


def add_total_marker(items: Column) -> Column:
    """Append a null sentinel that represents the whole row once the array is exploded."""
    return array_append(items, lit(None).cast("string"))


def after(items: Column | str, index: Column) -> Column:
    """Return the items after the zero-based ``index``."""
    return F.slice(items, index + 2, size(items))
