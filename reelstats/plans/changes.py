"""Queries over the catalogue's change feed."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.change_feed import (
    merge_updates,
    refresh_genre_stats,
    write_score_history,
)
from reelstats.operators import changes
from reelstats.sources.tables import MOVIE_UPDATES, MOVIES
from reelstats.workspace import new_folder


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the catalogue and return the stored result."""
    movies_df = MOVIES.read(spark, data_dir)
    updates_df = MOVIE_UPDATES.read(spark, data_dir)
    return merge_updates(movies_df, updates_df, new_folder(spark, "catalog"))


def genre_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-week snapshot of genre statistics for each week of the change feed."""
    movies_df = MOVIES.read(spark, data_dir)
    updates_df = MOVIE_UPDATES.read(spark, data_dir)
    return refresh_genre_stats(
        movies_df, updates_df, new_folder(spark, "weekly-genres")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each movie's score."""
    updates_df = MOVIE_UPDATES.read(spark, data_dir)
    return write_score_history(updates_df, new_folder(spark, "scores"))["history"]


def weekly_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by vote gain for each week."""
    return changes.weekly_vote_gainers(MOVIE_UPDATES.read(spark, data_dir))
