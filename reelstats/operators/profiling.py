"""Data-quality profiles. Each works on any flat table and covers all columns in one scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    length,
    lit,
    stddev_samp,
    struct,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from reelstats.functions.columns import (
    aggregate_to_rows,
    column,
    numeric_columns,
    explode_structs,
    record,
    string_columns,
    nan_to_null,
    replace_nan_with_null,
)
from reelstats.functions.numbers import infer_narrowest_type
from reelstats.functions.text import BLANK


def _profile_columns(
    df: DataFrame,
    col_names: Sequence[str],
    build_aggs: Callable[[str, Column], dict[str, object]],
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_aggs(name, col)``."""
    if not col_names:
        schema_template = record(column_name="", **build_aggs("", lit(None)))
        return aggregate_to_rows(df, [schema_template]).limit(0)
    return aggregate_to_rows(
        df,
        (
            record(column_name=name, **build_aggs(name, nan_to_null(df, name)))
            for name in col_names
        ),
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    column_structs = (
        record(column_index=index, column_name=name, data_type=data_type)
        for index, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.sparkSession.range(1, numPartitions=1).select(
        explode_structs(column_structs)
    )


def preview(df: DataFrame, col_names: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows, sorted by the selected columns for deterministic output."""
    cols = [column(name) for name in col_names]
    sorted_df = replace_nan_with_null(df.select(*cols)).orderBy(
        *(col.asc_nulls_last() for col in cols)
    )
    return sorted_df.limit(limit)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and its count and ratio of null or NaN values."""
    dtypes, total_rows = dict(df.dtypes), count("*")

    def build_aggs(name: str, col: Column) -> dict[str, object]:
        missing_count = total_rows - count(col)
        return {
            "data_type": dtypes.get(name, ""),
            "missing_count": missing_count,
            "total_rows": total_rows,
            "missing_ratio": try_divide(missing_count, total_rows),
        }

    return _profile_columns(df, df.columns, build_aggs)


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns; an empty string denotes complete rows."""
    missing_names = [when(nan_to_null(df, name).isNull(), name) for name in df.columns]
    return (
        df.groupBy(concat_ws(",", *missing_names).alias("missing_columns"))
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", F.col("row_count") / df.agg(count("*")).scalar())
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each numeric column."""

    def build_aggs(_: str, col: Column) -> dict[str, object]:
        double_col = col.cast("double")
        return {
            "value_count": count(double_col),
            "mean": avg(double_col),
            "stddev": stddev_samp(double_col),
            "min": F.min(double_col),
            "max": F.max(double_col),
        }

    return _profile_columns(df, numeric_columns(df), build_aggs)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return length stats and empty, blank, padded and multiline counts per string column."""

    def build_aggs(_: str, col: Column) -> dict[str, object]:
        edge_chars = concat(substring(col, 1, 1), substring(col, -1, 1))
        has_edge_whitespace = edge_chars.rlike(f"[{BLANK}]")
        blank_count = count_if(has_edge_whitespace & ~col.rlike(f"[^{BLANK}]"))
        return {
            "value_count": count(col),
            "empty_count": count_if(col == ""),
            "blank_count": blank_count,
            "padded_count": count_if(has_edge_whitespace) - blank_count,
            "multiline_count": count_if(col.contains("\n") | col.contains("\r")),
            "max_chars": F.max(length(col)),
            "avg_chars": avg(length(col)),
        }

    return _profile_columns(df, string_columns(df), build_aggs)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return each string column's position, narrowest inferred type and non-null count."""
    positions = {name: index for index, name in enumerate(df.columns, start=1)}

    def build_aggs(name: str, col: Column) -> dict[str, object]:
        return {
            "column_index": positions.get(name, 0),
            "inferred_type": infer_narrowest_type(col),
            "value_count": count(col),
        }

    return _profile_columns(df, df.columns, build_aggs)


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count rows per value of a column, most frequent first. Null and NaN form one group."""
    counts_df = df.groupBy(nan_to_null(df, col_name).alias(col_name)).agg(
        count("*").alias("row_count")
    )
    return counts_df.orderBy(desc("row_count"), column(col_name).asc_nulls_last())


def compute_column_modes(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count and mode, choosing the lowest value on ties.

    The aggregation shuffles by value, so it scales to high-cardinality columns.
    """

    def build_value_struct(name: str) -> Column:
        col = nan_to_null(df, name)
        data_type = df.schema[name].dataType
        is_numeric = isinstance(data_type, NumericType)
        return record(
            column_name=name,
            number=lit(col if is_numeric else None).cast("double"),
            # Distinguishes large integers that lose precision when cast to double.
            whole=lit(col if isinstance(data_type, IntegralType) else None).cast(
                "bigint"
            ),
            text=lit(None if is_numeric else col).cast("string"),
        )

    counts_df = (
        df.select(explode_structs(map(build_value_struct, df.columns)))
        .where(F.col("number").isNotNull() | F.col("text").isNotNull())
        .groupBy("column_name", "number", "whole", "text")
        .count()
    )
    zero_counts_df = describe_schema(df).select("column_name", lit(0).alias("count"))
    mode = F.min(struct(-F.col("count"), "number", "whole", "text"))
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(F.col("count") > 0).alias("distinct_count"),
            mode["number"].alias("mode_number"),
            mode["text"].alias("mode_text"),
            F.max("count").alias("mode_count"),
        )
    )
