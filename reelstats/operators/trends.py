"""Yearly trends in movie counts and mean scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from reelstats.functions.lists import split_list, add_total_marker
from reelstats.functions.numbers import sum_or_zero
from reelstats.operators.genres import explode_distinct_genres
from reelstats.operators.joins import join_lookup
from reelstats.operators.scores import count_and_mean_aggs, count_by_score

FIRST_TREND_YEAR = 1990


def aggregate_year_totals(
    score_counts_df: DataFrame, first_year: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Roll up score counts to yearly counts and means (two decimals) from ``first_year`` on."""
    recent_df = score_counts_df.where(col("year") >= first_year)
    return recent_df.groupBy("year").agg(*count_and_mean_aggs(col("copies")))


def year_trend(cleaned_df: DataFrame, first_year: int = FIRST_TREND_YEAR) -> DataFrame:
    """Return yearly counts and mean scores (two decimals) in year order from ``first_year`` on."""
    return aggregate_year_totals(
        count_by_score(cleaned_df, "year"), first_year
    ).orderBy("year")


def build_genre_year_cube(
    cleaned_df: DataFrame, first_year: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Aggregate count, votes and mean score at the 'genre_year', 'genre', 'year' and 'all' levels.

    The first two levels count a movie once per genre; the last two count it only once. A plain
    ``cube`` over exploded genres would double-count multi-genre movies in the last two.
    """
    score_counts_df = (
        cleaned_df.where(col("year") >= first_year)
        .select("*", explode(add_total_marker(split_list("genres"))).alias("genre"))
        .groupBy("genre", "year", "rating_score")
        .agg(count("*").alias("copies"), F.sum("rating_count").alias("votes"))
    )
    by_genre = col("genre").isNotNull()
    by_year = col("year").isNotNull()
    level = (
        when(by_genre & by_year, "genre_year")
        .when(by_genre, "genre")
        .when(by_year, "year")
    )
    return (
        score_counts_df.groupingSets([["genre", "year"], ["genre"]], "genre", "year")
        .agg(
            *count_and_mean_aggs(col("copies")), sum_or_zero("votes").alias("vote_sum")
        )
        .withColumn("level_name", level.otherwise("all"))
        .select("level_name", "genre", "year", "movie_count", "vote_sum", "avg_rating")
    )


def compute_genre_year_momentum(
    rated_df: DataFrame, first_year: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Return each genre's yearly share, year-over-year count change and 3-year moving mean score.

    Windows span calendar years, so a year without movies counts as zero rather than being skipped.
    """
    recent_df = rated_df.where(col("year") >= first_year - 2)
    genre_year_df = (
        explode_distinct_genres(recent_df)
        .groupBy("genre", "year")
        .agg(count("*").alias("movie_count"), F.sum("rating_score").alias("score_sum"))
    )
    genre_window = Window.partitionBy("genre").orderBy("year")
    prev_year_count = coalesce(
        F.sum("movie_count").over(genre_window.rangeBetween(-1, -1)), lit(0)
    )
    window_3y = genre_window.rangeBetween(-2, 0)
    moving_mean = F.sum("score_sum").over(window_3y) / F.sum("movie_count").over(
        window_3y
    )
    trends_df = genre_year_df.withColumns(
        {
            "count_change": col("movie_count") - prev_year_count,
            "avg_rating_3y": moving_mean,
        }
    ).where(col("year") >= first_year)
    return join_lookup(trends_df, recent_df.groupBy("year").count(), ["year"]).select(
        "genre",
        "year",
        "movie_count",
        (col("movie_count") / col("count")).alias("year_share"),
        "count_change",
        "avg_rating_3y",
    )
