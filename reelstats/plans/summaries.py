"""Text analysis queries over the plot summaries."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.search import build_index, search
from reelstats.operators import similarity, sketches, terms, words
from reelstats.operators.cleaning import rated
from reelstats.sources.tables import MOVIES, STOP_WORDS
from reelstats.workspace import new_folder, ensure_parallelism

SAVED_SEARCHES = (
    "Disusk kizuth",
    "muv fisusk, NAKEL",
    "sosov",
    "蔳簒绠寨",
    "屎琅 magil",
)


def _read_summaries(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_parallelism(
        MOVIES.read(spark, data_dir).select(*extra_columns, "summary")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the raw summaries, sorted by descending frequency."""
    return words.get_most_frequent_words(
        words.count_words(_read_summaries(spark, data_dir))
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the raw summaries without a full vocabulary sort."""
    return words.get_most_frequent_words(
        words.count_words(_read_summaries(spark, data_dir)), limit=10
    )


def han_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Han character bigrams, since whitespace tokenization leaves whole clauses unsplit."""
    return words.count_han_pairs(_read_summaries(spark, data_dir))


def top_terms_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms per genre, excluding stop words."""
    movies = _read_summaries(spark, data_dir, "genres")
    return terms.get_top_terms_per_genre(movies, STOP_WORDS.read(spark, data_dir))


def summary_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five terms by TF-IDF from each movie's summary."""
    movies = _read_summaries(spark, data_dir, "movie_id")
    return terms.extract_summary_keywords(movies, STOP_WORDS.read(spark, data_dir))


def term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per term to find terms associated with high or low scores."""
    movies = rated(_read_summaries(spark, data_dir, "rating_score"))
    return terms.compute_term_ratings(movies, STOP_WORDS.read(spark, data_dir))


def terms_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the highest lift in each decade."""
    movies = _read_summaries(spark, data_dir, "year")
    return terms.get_top_terms_per_decade(movies, STOP_WORDS.read(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all summary words, with estimated counts."""
    return sketches.approx_frequent_words(_read_summaries(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbors for each movie by plot similarity."""
    movies = _read_summaries(spark, data_dir, "movie_id")
    return similarity.find_similar_movies(movies, STOP_WORDS.read(spark, data_dir))


def summary_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all summaries and return the ten most relevant movies for each saved search."""
    index_dir = new_folder(spark, "index")
    build_index(spark, data_dir, index_dir)
    return search(spark, index_dir, SAVED_SEARCHES)
