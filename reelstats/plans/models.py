"""Queries that fit a model to the catalog. Some also store and log a summary of the fit."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelstats.models import (
    effects,
    forecast,
    genre,
    regression,
    segmentation,
    segments,
    topics,
)
from reelstats.operators.cleaning import rated
from reelstats.sources.results import store
from reelstats.sources.tables import GENRE_SPELLINGS, MOVIES, STOP_WORDS, WEB_REQUESTS
from reelstats.workspace import new_folder, ensure_parallelism

logger = logging.getLogger(__name__)


def _store_and_log_summary(label: str, summary: DataFrame) -> None:
    """Store a summary and log its rows. It must be small enough to collect to the driver."""
    folder = new_folder(summary.sparkSession, label)
    for row in store(summary, folder).collect():
        logger.info("%s: %s (stored in %s)", label, row.asDict(), folder)


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre for movies without a standard one and for the holdout set."""
    movies = ensure_parallelism(MOVIES.read(spark, data_dir))
    predictions = genre.predict_genre(movies, GENRE_SPELLINGS.read(spark, data_dir))
    _store_and_log_summary("genre-accuracy", predictions.evaluation)
    return predictions.rows


def predict_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the year for movies with a missing or implausible one and for the holdout set."""
    predictions = regression.predict_year(
        ensure_parallelism(MOVIES.read(spark, data_dir))
    )
    _store_and_log_summary("year-error", predictions.evaluation)
    return predictions.rows


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the score for movies with a missing or implausible one and for the holdout set."""
    predictions = regression.predict_score(
        ensure_parallelism(MOVIES.read(spark, data_dir))
    )
    _store_and_log_summary("score-error", predictions.evaluation)
    return predictions.rows


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rated movies into eight segments by age, score and popularity."""
    clustering = segments.cluster_movies(rated(MOVIES.read(spark, data_dir)))
    _store_and_log_summary("segment-centres", clustering.centres)
    return clustering.films


def director_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate director and year effects on scores, each controlling for the other."""
    return effects.director_year_effects(rated(MOVIES.read(spark, data_dir)))


def summary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's topic distribution, with the top terms of each topic."""
    movies = ensure_parallelism(
        MOVIES.read(spark, data_dir).select("movie_id", "summary")
    )
    return topics.fit_summary_topics(movies, STOP_WORDS.read(spark, data_dir)).mixes


def segmented_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in unspaced Han summaries, using word boundaries learned from the text."""
    return segmentation.segmented_word_count(
        ensure_parallelism(MOVIES.read(spark, data_dir).select("summary"))
    )


def visit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly visits for the last logged week (as a backtest) and the following week."""
    predictions = forecast.forecast_visits(WEB_REQUESTS.read(spark, data_dir))
    _store_and_log_summary("forecast-error", predictions.evaluation)
    return predictions.rows
