"""Run the four standard analyses on a cleaned catalogue."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from reelstats.operators.genres import genre_stats
from reelstats.operators.ordered import SortOrder, add_row_numbers
from reelstats.operators.rankings import top_per_genre, top_rated
from reelstats.operators.trends import year_trend
from reelstats.sources.csv_files import read_csv
from reelstats.sources.results import store_all
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES
from reelstats.workspace import staged


def run_standard_analyses(cleaned_df: DataFrame, top: int = 10) -> dict[str, DataFrame]:
    """Compute genre statistics, the ``top`` films, the yearly trend and the top three per genre."""
    return {
        "genre_stats": genre_stats(cleaned_df),
        "top_rated": top_rated(cleaned_df, top),
        "year_trend": year_trend(cleaned_df),
        "top_per_genre": top_per_genre(cleaned_df),
    }


def analyse_export(
    spark: SparkSession, source: str, output: str, top: int = 10
) -> dict[str, DataFrame]:
    """Analyse the cleaned CSV export at ``source``; each result overwrites ``<output>/<name>``."""
    export_df = read_csv(spark, source, MOVIES.schema, markers=())
    with staged(export_df.select(*MAIN_COLUMNS)) as cleaned_df:
        return store_all(run_standard_analyses(cleaned_df, top), output)


def union_analyses(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four results, tagging each row with ``result_name`` and its ``place`` within it."""
    genre_stats_df = _add_row_numbers(
        results["genre_stats"], [desc("movie_count"), "genre_list"]
    )
    year_trend_df = _add_row_numbers(results["year_trend"], ["year"])
    column_mapping = {
        "genre_list": "genre",
        "genre_single": "genre",
        "rank_in_genre": "place",
    }
    result_dfs = (
        df.withColumnsRenamed(column_mapping).withColumn("result_name", lit(name))
        for name, df in {
            **results,
            "genre_stats": genre_stats_df,
            "year_trend": year_trend_df,
        }.items()
    )
    place = col("place").cast("int")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    ).select(
        "result_name", "genre", place, *MAIN_COLUMNS[1:], "movie_count", "avg_rating"
    )


def _add_row_numbers(stored_df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Add row numbers as ``place``. Single-file input fits in one task and needs no checkpoint."""
    if len(stored_df.inputFiles()) == 1:
        return stored_df.coalesce(1).withColumn(
            "place", row_number().over(Window.orderBy(*sort_order))
        )
    return add_row_numbers(stored_df, sort_order, "place")
