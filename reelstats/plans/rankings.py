"""Queries that rank movies and directors."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.ranking import write_ranking
from reelstats.operators import directors, distributions, rankings
from reelstats.operators.cleaning import clean, rated
from reelstats.sources.tables import MOVIES
from reelstats.workspace import new_folder


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated cleaned movies with more than 10,000 votes."""
    return rankings.top_rated(clean(MOVIES.read(spark, data_dir))).drop("place")


def top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's three highest-rated cleaned movies with more than 5,000 votes."""
    return rankings.top_per_genre(clean(MOVIES.read(spark, data_dir)))


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies, using a Bayesian average instead of a vote threshold."""
    return rankings.get_weighted_top_rated(rated(MOVIES.read(spark, data_dir)))


def best_of_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top movie per genre and year, including ties, with the runner-up score."""
    return rankings.get_best_per_genre_year(rated(MOVIES.read(spark, data_dir)))


def genre_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each movie within each of its genres, with the fraction of movies that score lower."""
    return distributions.rank_within_genres(rated(MOVIES.read(spark, data_dir)))


def catalog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by descending score and write them to files in rank order."""
    return write_ranking(MOVIES.read(spark, data_dir), new_folder(spark, "ranked"))[
        "ranking"
    ]


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rated movies per director: counts, mean score, year range and top movie."""
    return directors.director_stats(rated(MOVIES.read(spark, data_dir)))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's centrality in the co-director graph."""
    return directors.director_influence(MOVIES.read(spark, data_dir))
