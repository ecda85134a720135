"""Drop or impute missing values, and audit the effect on the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from reelstats.functions.columns import FLOATING_TYPES, column, nan_to_null
from reelstats.functions.numbers import sum_or_zero
from reelstats.operators.joins import join_lookup
from reelstats.workspace import checkpoint_rows

# The label for a missing genre; it means "unknown".
UNKNOWN_GENRE = "未知"


def drop_missing(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``required_cols`` is null or NaN."""
    for col_name in required_cols:
        df = df.where(column(col_name).isNotNull())
        if isinstance(df.schema[col_name].dataType, FLOATING_TYPES):
            df = df.where(~isnan(column(col_name)))
    return df


def weighted_mode(value: Column, weight: Column) -> Column:
    """Return an aggregate for the mode of pre-counted non-null values, the lowest on ties."""
    candidate = struct((-weight).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull() & (weight > 0), candidate))["value"]


def mode_subquery(df: DataFrame, col_name: str) -> Column:
    """Return a column's mode as a scalar subquery, or null if the column has no values.

    Values are counted with a shuffle, whereas ``F.mode`` collects all distinct values in one task.
    """
    counts = (
        drop_missing(df, [col_name]).groupBy(column(col_name).alias("value")).count()
    )
    return counts.orderBy(desc("count"), "value").select("value").limit(1).scalar()


def impute_mode(df: DataFrame, col_name: str) -> DataFrame:
    """Fill a column's missing values with its mode, using the lowest value on ties."""
    return df.withColumn(
        col_name, coalesce(nan_to_null(df, col_name), mode_subquery(df, col_name))
    )


def impute_constant(df: DataFrame, col_name: str, fill_value: object) -> DataFrame:
    """Fill a column's missing values with ``fill_value``. Empty strings do not count as missing."""
    return df.withColumn(col_name, coalesce(nan_to_null(df, col_name), lit(fill_value)))


def rated(movies: DataFrame) -> DataFrame:
    """Return the rows that have a score."""
    return drop_missing(movies, ["rating_score"])


def label_unknown_genres(movies: DataFrame) -> DataFrame:
    """Fill null ``genres`` with ``UNKNOWN_GENRE``."""
    return impute_constant(movies, "genres", UNKNOWN_GENRE)


def clean(movies: DataFrame) -> DataFrame:
    """Drop unrated rows, impute years with the mode of the rest, and label missing genres.

    All other columns pass through unchanged, and duplicate rows are kept.
    """
    return label_unknown_genres(impute_mode(rated(movies), "year"))


def audit_cleaning(movies: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows :func:`clean` drops and the values it imputes."""
    is_rated = nan_to_null(movies, "rating_score").isNotNull()
    per_year = movies.groupBy("year").agg(
        count("*").alias("all_rows"),
        count_if(is_rated).alias("kept"),
        count_if(is_rated & col("genres").isNull()).alias("without_genres"),
    )
    fill_year = weighted_mode(col("year"), col("kept"))
    null_year_count = sum_or_zero(when(col("year").isNull(), col("kept")))
    return per_year.agg(
        sum_or_zero("all_rows").alias("rows_before"),
        sum_or_zero("kept").alias("rows_after"),
        sum_or_zero(col("all_rows") - col("kept")).alias("rows_removed"),
        fill_year.alias("fill_year"),
        when(fill_year.isNotNull(), null_year_count).otherwise(0).alias("years_filled"),
        sum_or_zero("without_genres").alias("genres_filled"),
    )


def cleaning_effect_by_year(movies: DataFrame) -> DataFrame:
    """Count dropped and imputed rows per non-null year, with the mean score before and after."""
    score = nan_to_null(movies, "rating_score")
    per_year = checkpoint_rows(
        movies.groupBy("year").agg(
            count("*").alias("raw_count"),
            count(score).alias("kept"),
            sum_or_zero(score).alias("score_sum"),
        )
    )
    year = col("year")
    imputed_stats = per_year.agg(
        struct(
            weighted_mode(year, col("kept")).alias("year"),
            sum_or_zero(when(year.isNull(), col("kept"))).alias("kept"),
            sum_or_zero(when(year.isNull(), col("score_sum"))).alias("score_sum"),
        )
    ).scalar()
    filled_count = when(year == col("moved.year"), col("moved.kept")).otherwise(0)
    filled_sum = when(year == col("moved.year"), col("moved.score_sum")).otherwise(0)
    return (
        per_year.where(year.isNotNull())
        .withColumn("moved", imputed_stats)
        .select(
            "year",
            "raw_count",
            (col("raw_count") - col("kept")).alias("dropped_count"),
            filled_count.alias("filled_count"),
            try_divide("score_sum", "kept").alias("avg_stated"),
            try_divide(col("score_sum") + filled_sum, col("kept") + filled_count).alias(
                "avg_cleaned"
            ),
        )
    )


def impute_year_by_director(movies: DataFrame) -> DataFrame:
    """Impute missing years with the mode for the same ``directors`` string, else the global mode.

    ``year_source`` records where each year came from: 'given', 'directors' or 'catalogue'. Only the
    rows without a year go through the join.
    """
    year = col("year")
    movies_with_year = movies.where(year.isNotNull())
    director_modes = (
        movies_with_year.where(col("directors") != "")
        .groupBy("directors", "year")
        .count()
        .groupBy("directors")
        .agg(weighted_mode(year, col("count")).alias("usual_year"))
    )
    year_source = when(col("usual_year").isNotNull(), "directors").otherwise(
        "catalogue"
    )
    imputed_movies = (
        join_lookup(movies.where(year.isNull()), director_modes, ["directors"], "left")
        .withColumn("year", coalesce("usual_year", mode_subquery(movies, "year")))
        .withColumn("year_source", year_source)
        .drop("usual_year")
    )
    return movies_with_year.withColumn("year_source", lit("given")).unionByName(
        imputed_movies
    )
