"""Queries for genre statistics and yearly trends."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import distributions, genres, itemsets, sketches, trends
from reelstats.operators.cleaning import clean, label_unknown_genres, rated
from reelstats.sources.tables import GENRE_SPELLINGS, MOVIES


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned catalogue into one row per movie and genre."""
    return genres.explode_genres(clean(MOVIES.read(spark, data_dir))).select(
        "movie_id", "genre"
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and mean score per known genre, sorted by descending count."""
    return genres.genre_stats(rated(MOVIES.read(spark, data_dir)))


def genre_stats_rated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and unrounded mean score per genre in the raw catalogue."""
    return genres.compute_rated_genre_stats(
        label_unknown_genres(MOVIES.read(spark, data_dir))
    )


def standard_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per normalized genre, flagging spellings missing from the lookup table."""
    labelled_df = label_unknown_genres(rated(MOVIES.read(spark, data_dir)))
    return genres.compute_normalized_genre_stats(
        labelled_df, GENRE_SPELLINGS.read(spark, data_dir)
    )


def genre_stats_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's mean score and standard error from a random sample of 500 movies."""
    return sketches.sampled_genre_stats(rated(MOVIES.read(spark, data_dir)))


def clipped_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per genre, excluding outliers such as placeholder zeros."""
    return distributions.clipped_genre_stats(rated(MOVIES.read(spark, data_dir)))


def genre_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score percentiles and the vote-weighted mean per genre."""
    return distributions.compute_genre_score_distribution(
        rated(MOVIES.read(spark, data_dir))
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, lift and mean score for each genre pair."""
    return genres.compute_genre_pair_stats(rated(MOVIES.read(spark, data_dir)))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre and country itemsets with at least 0.5% support among rated movies."""
    return itemsets.frequent_tag_sets(rated(MOVIES.read(spark, data_dir)))


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaned catalogue's movie count and mean score per year from 1990 onwards."""
    return trends.year_trend(clean(MOVIES.read(spark, data_dir)))


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate count, votes and mean score by genre and year, with subtotals and a grand total."""
    return trends.build_genre_year_cube(clean(MOVIES.read(spark, data_dir)))


def genre_year_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly share, year-over-year change and 3-year rolling mean score."""
    return trends.compute_genre_year_momentum(rated(MOVIES.read(spark, data_dir)))
