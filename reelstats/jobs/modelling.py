"""Jobs that fit a model and write its output alongside an evaluation or summary table."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.models import forecast, genre, regression, segments, topics
from reelstats.models.clues import Predictions
from reelstats.operators.cleaning import rated
from reelstats.sources.results import store_all
from reelstats.sources.tables import GENRE_SPELLINGS, MOVIES, STOP_WORDS, WEB_REQUESTS
from reelstats.workspace import ensure_parallelism


def write_genres(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write predicted primary genres and their holdout accuracy against the baseline."""
    movies = ensure_parallelism(MOVIES.read(spark, data_dir))
    spellings = GENRE_SPELLINGS.read(spark, data_dir)
    return _store_predictions(genre.predict_genre(movies, spellings), output)


def write_years(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write predicted years and their holdout error against the baseline."""
    movies = ensure_parallelism(MOVIES.read(spark, data_dir))
    return _store_predictions(regression.predict_year(movies), output)


def write_scores(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write predicted scores and their holdout error against the baseline."""
    movies = ensure_parallelism(MOVIES.read(spark, data_dir))
    return _store_predictions(regression.predict_score(movies), output)


def write_forecast(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write next week's hourly visit forecast and its holdout error against the baseline."""
    return _store_predictions(
        forecast.forecast_visits(WEB_REQUESTS.read(spark, data_dir)), output
    )


def write_segments(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write each film's cluster assignment and each cluster's size and centroid."""
    clusters = segments.cluster_movies(rated(MOVIES.read(spark, data_dir)))
    return store_all({"films": clusters.films, "centres": clusters.centres}, output)


def write_topics(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write each topic's top terms with their weights and each film's topic distribution."""
    movies = ensure_parallelism(
        MOVIES.read(spark, data_dir).select("movie_id", "summary")
    )
    topic_results = topics.fit_summary_topics(movies, STOP_WORDS.read(spark, data_dir))
    return store_all(
        {
            "terms": topic_results.terms,
            "mixes": topic_results.mixes.drop("leading_terms"),
        },
        output,
    )


def _store_predictions(predictions: Predictions, output: str) -> dict[str, DataFrame]:
    results = {"predictions": predictions.rows, "evaluation": predictions.evaluation}
    return store_all(results, output)
