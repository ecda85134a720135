"""Helpers for selecting columns by type, converting NaN to null and unpivoting columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

FLOATING_TYPES = (FloatType, DoubleType)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so missing values are always null."""
    if isinstance(df.schema[name].dataType, FLOATING_TYPES):
        return when(~isnan(column(name)), column(name))
    return column(name)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FLOATING_TYPES)
    ]
    return df.withColumns({name: nan_to_null(df, name) for name in float_columns})


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode ``structs`` into one row each. All structs must have the same schema."""
    return inline(array(*structs))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass over ``df``, returning one row per struct."""
    return df.agg(array(*agg_structs).alias("records")).select(inline("records"))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
