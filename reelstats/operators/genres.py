"""Counts and mean scores per genre, and genre co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
)

from reelstats.functions.columns import nan_to_null
from reelstats.functions.lists import (
    LIST_DELIMITER,
    after,
    split_distinct,
    split_list,
    add_total_marker,
)
from reelstats.functions.text import strip
from reelstats.operators.cleaning import UNKNOWN_GENRE
from reelstats.operators.joins import join_lookup
from reelstats.operators.scores import count_and_mean_aggs, count_by_score
from reelstats.workspace import checkpoint_rows


def explode_genres(
    movies: DataFrame, output_col: str = "genre", delimiter: str = LIST_DELIMITER
) -> DataFrame:
    """Explode ``genres`` verbatim, so 'a/a' gives two rows and 'a/' includes an empty item."""
    return movies.select(
        "*", explode(split_list("genres", delimiter)).alias(output_col)
    )


def explode_distinct_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per distinct non-empty item, as ``genre``."""
    return movies.select("*", explode(split_distinct("genres")).alias("genre"))


def aggregate_genre_totals(
    counts: DataFrame, exclude: Sequence[str] = (UNKNOWN_GENRE,)
) -> DataFrame:
    """Compute row count and mean score (two decimals) per ``genre_list``, weighted by ``copies``."""
    filtered_counts = counts.where(~col("genre_list").isin(*exclude))
    return filtered_counts.groupBy("genre_list").agg(
        *count_and_mean_aggs(col("copies"))
    )


def genre_stats(
    movies: DataFrame, exclude: Sequence[str] = (UNKNOWN_GENRE,)
) -> DataFrame:
    """Compute row count and mean score (two decimals) per raw genre, largest genre first.

    A film counts in each of its genres. Unrated rows, if any, count but do not affect the mean.
    Rows are pre-aggregated by ``genres`` string and score, so each list is split once per group.
    """
    counts = explode_genres(count_by_score(movies, "genres"), "genre_list")
    return aggregate_genre_totals(counts, exclude).orderBy(
        desc("movie_count"), "genre_list"
    )


def compute_rated_genre_stats(movies: DataFrame) -> DataFrame:
    """Compute rated row count and unrounded mean score per genre, including unrated genres."""
    score = nan_to_null(movies, "rating_score")
    return (
        explode_genres(movies, "genre_list")
        .groupBy("genre_list")
        .agg(count(score).alias("movie_count"), avg(score).alias("avg_rating"))
        .orderBy(desc("movie_count"), "genre_list")
    )


def compute_normalized_genre_stats(
    movies: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Compute row count and mean score per genre, normalizing whitespace, case and translations.

    A spelling missing from ``spellings`` becomes its own genre, with ``listed`` false. Rows are
    pre-aggregated by ``genres`` string and score, so normalization runs once per group.
    """
    spelling = lower(strip(col("piece"))).alias("spelling")
    spelling_counts = (
        explode_genres(count_by_score(movies, "genres"), "piece")
        .select("genres", "rating_score", "copies", spelling)
        .where(col("spelling") != "")
    )
    stats = (
        join_lookup(spelling_counts, spellings, ["spelling"], "left")
        .select(
            "genres",
            "rating_score",
            "copies",
            coalesce("genre", "spelling").alias("genre"),
        )
        .distinct()
        .groupBy("genre")
        .agg(*count_and_mean_aggs(col("copies")))
    )
    canonical_genres = spellings.select("genre", lit(True).alias("listed")).distinct()
    return stats.join(canonical_genres, "genre", "left").select(
        "genre", col("listed").isNotNull().alias("listed"), "movie_count", "avg_rating"
    )


def compute_genre_pair_stats(rated: DataFrame) -> DataFrame:
    """Compute row count, mean score and lift for each pair of co-occurring genres.

    Lift is the ratio of observed co-occurrence to that expected under independence. Each distinct
    ``genres`` string is exploded once, with null meaning "any genre", so one aggregation counts
    the pairs, the single genres and all rows.
    """
    genre_lists = (
        rated.groupBy("genres")
        .agg(count("*").alias("copies"), F.sum("rating_score").alias("score_sum"))
        .withColumn("genres", add_total_marker(sort_array(split_distinct("genres"))))
        .where(size("genres") > 1)
    )
    counts = checkpoint_rows(
        genre_lists.select("*", posexplode("genres").alias("position", "genre_a"))
        .select("*", explode_outer(after("genres", col("position"))).alias("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("copies").alias("movie_count"), F.sum("score_sum").alias("score_sum")
        )
    )
    row_count = col("movie_count").cast("double")
    total_rows = counts.where(col("genre_a").isNull()).agg(F.sum(row_count)).scalar()
    single_genres = counts.where(col("genre_b").isNull())
    pairs = counts.where(col("genre_b").isNotNull())
    for side in ("genre_a", "genre_b"):
        genre_counts = single_genres.select(
            col("genre_a").alias(side), row_count.alias(f"{side}_rows")
        )
        pairs = join_lookup(pairs, genre_counts, [side])
    return pairs.select(
        "genre_a",
        "genre_b",
        "movie_count",
        (col("score_sum") / row_count).alias("avg_rating"),
        (row_count * total_rows / (col("genre_a_rows") * col("genre_b_rows"))).alias(
            "lift"
        ),
    )
