"""Term statistics for plot summaries by genre, movie, score and decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    log,
    lower,
    octet_length,
)

from reelstats.functions.lists import split_distinct
from reelstats.functions.periods import decade_of
from reelstats.functions.text import terms
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import get_top_n_per_group
from reelstats.workspace import compute_num_partitions, stage

_TEXT_PER_PART = 2**24


def partition_summaries(movies_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null ``movie_id, summary`` rows and their partition count.

    The partition count scales with text size so that each partition's terms fit in task memory.
    """
    summaries_df = movies_df.select("movie_id", "summary").dropna()
    n_bytes = summaries_df.agg(F.sum(octet_length("summary"))).first()[0] or 0
    n_partitions = compute_num_partitions(
        movies_df.sparkSession, n_bytes, _TEXT_PER_PART
    )
    return (
        summaries_df.repartition(n_partitions, *summaries_df.columns).distinct(),
        n_partitions,
    )


def explode_terms(
    df: DataFrame, stop_words_df: DataFrame, once_per_row: bool = False
) -> DataFrame:
    """Explode ``summary`` into one ``term`` row per occurrence, excluding stop words."""
    term_array = array_distinct(terms("summary")) if once_per_row else terms("summary")
    exploded_df = df.select("*", explode(term_array).alias("term")).drop("summary")
    return exploded_df.join(
        stop_words_df.select(lower("word").alias("term")), "term", "left_anti"
    )


def with_document_frequency(movie_terms_df: DataFrame) -> DataFrame:
    """Add each term's document frequency (``holders``) to distinct ``movie_id, term`` rows.

    Most terms occur in only one movie. Defaulting those to 1 makes the lookup table much smaller.
    """
    doc_freqs_df = movie_terms_df.groupBy("term").agg(count("*").alias("holders"))
    shared_df = doc_freqs_df.where(col("holders") > 1)
    return join_lookup(movie_terms_df, shared_df, ["term"], "left").fillna(1, "holders")


def get_top_terms_per_genre(
    movies_df: DataFrame, stop_words_df: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most frequent terms in each genre's summaries."""
    summaries_df = movies_df.where(col("genres") != "").select(
        split_distinct("genres").alias("genres"), "summary"
    )
    counts_df = (
        explode_terms(summaries_df, stop_words_df)
        .select(explode("genres").alias("genre"), "term")
        .groupBy("genre", "term")
        .agg(count("*").alias("term_count"))
    )
    top_terms_df = get_top_n_per_group(
        counts_df, ["genre"], [desc("term_count"), "term"], limit
    )
    return top_terms_df.select("genre", "place", "term", "term_count")


def extract_summary_keywords(
    movies_df: DataFrame, stop_words_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each movie's top terms by TF-IDF. Rows with the same ID form one document."""
    summaries_df = movies_df.where(col("movie_id").isNotNull()).select(
        "movie_id", "summary"
    )
    counts_df = stage(
        explode_terms(summaries_df, stop_words_df).groupBy("movie_id", "term").count()
    )
    n_movies = counts_df.agg(count_distinct("movie_id")).scalar()
    idf = log(n_movies / col("holders"))
    tfidf_df = with_document_frequency(counts_df).select(
        "movie_id", "term", (col("count") * idf).alias("weight")
    )
    top_terms_df = get_top_n_per_group(
        tfidf_df, ["movie_id"], [desc("weight"), "term"], limit
    )
    return top_terms_df.select("movie_id", "place", "term", "weight")


def compute_term_ratings(
    rated_df: DataFrame,
    stop_words_df: DataFrame,
    min_rows: int = 20,
    high_score: float = 8.0,
) -> DataFrame:
    """Return the mean score and high-score share for each term in at least ``min_rows`` rows."""
    score = col("rating_score")
    return (
        explode_terms(
            rated_df.select(score, "summary"), stop_words_df, once_per_row=True
        )
        .groupBy("term")
        .agg(
            count("*").alias("movie_count"),
            avg(score).alias("avg_rating"),
            (count_if(score >= high_score) / count("*")).alias("high_share"),
        )
        .where(col("movie_count") >= min_rows)
    )


def get_top_terms_per_decade(
    movies_df: DataFrame, stop_words_df: DataFrame, limit: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return each decade's top terms by lift (share of the decade's rows / share of all rows)."""
    summaries_df = movies_df.where(col("year").isNotNull()).select(
        decade_of(col("year")).alias("decade"), "summary"
    )
    movie_count = col("movie_count")
    # Within a decade, lift is proportional to movie_count / holders. Doubles cannot distinguish
    # close ratios of large counts; 25 decimal places are enough for counts up to a trillion.
    decade_share = movie_count.cast("decimal(38,25)") / col("holders").cast(
        "decimal(13,0)"
    )
    counts_df = (
        explode_terms(summaries_df, stop_words_df, once_per_row=True)
        .groupBy("decade", "term")
        .agg(count("*").alias("movie_count"))
        .withColumn("holders", F.sum(movie_count).over(Window.partitionBy("term")))
        .where(movie_count >= min_rows)
    )
    top_terms_df = get_top_n_per_group(
        counts_df, ["decade"], [decade_share.desc(), movie_count.desc(), "term"], limit
    )
    total_rows = summaries_df.agg(count("*")).scalar()
    lift = (movie_count / col("count")) / (col("holders") / total_rows)
    return join_lookup(
        top_terms_df, summaries_df.groupBy("decade").count(), ["decade"]
    ).select("decade", "place", "term", "movie_count", lift.alias("lift"))
