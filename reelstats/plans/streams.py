"""Queries that run a streaming job over an entire table and return its final stored output."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.words import get_most_frequent_words
from reelstats.sources.archive import restore_deliveries
from reelstats.sources.csv_files import watch_folder
from reelstats.sources.tables import MOVIE_FILES, MOVIE_UPDATES, MOVIES, WEB_REQUESTS
from reelstats.streaming.catalog import GenreStats, WordCounts, YearTrend
from reelstats.streaming.changes import FeedQuality, GenreLeaderboard
from reelstats.streaming.deliveries import DeliveryIngest
from reelstats.streaming.visits import HourlyVisits, VisitCounter, VisitSessions
from reelstats.workspace import new_folder


def visit_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of visits."""
    job = VisitCounter(spark, new_folder(spark, "visit-counter"))
    return job.catch_up(WEB_REQUESTS.stream(spark, data_dir))


def hourly_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, distinct requests and distinct clients per hour."""
    job = HourlyVisits(spark, new_folder(spark, "hourly-visits"))
    return job.catch_up(WEB_REQUESTS.stream(spark, data_dir))


def visit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's visits, splitting on inactivity gaps longer than 30 minutes."""
    job = VisitSessions(spark, new_folder(spark, "sessions"))
    return job.catch_up(WEB_REQUESTS.stream(spark, data_dir))


def genre_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and mean score per known genre."""
    job = GenreStats(spark, new_folder(spark, "genre-stats"))
    return job.catch_up(MOVIES.stream(spark, data_dir))


def year_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and mean score per year from 1990, imputing missing years."""
    job = YearTrend(spark, new_folder(spark, "year-trend"))
    return job.catch_up(MOVIES.stream(spark, data_dir))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in the summaries."""
    job = WordCounts(spark, new_folder(spark, "word-counts"))
    return get_most_frequent_words(
        job.catch_up(MOVIES.stream(spark, data_dir)), limit=100
    )


def top_per_genre_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per genre, using each movie's latest state in the change feed."""
    job = GenreLeaderboard(spark, new_folder(spark, "genre-leaders"))
    return job.catch_up(MOVIE_UPDATES.stream(spark, data_dir))


def missing_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the change feed per day and column."""
    job = FeedQuality(spark, new_folder(spark, "feed-quality"))
    return job.catch_up(MOVIE_UPDATES.stream(spark, data_dir))


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV deliveries and return the rated records with their source file IDs."""
    archive = MOVIE_FILES.read(spark, data_dir)
    landing_dir = restore_deliveries(
        archive, new_folder(spark, "landing"), keep_ids=True
    )
    job = DeliveryIngest(spark, new_folder(spark, "ingest"))
    return job.catch_up(watch_folder(spark, landing_dir))
