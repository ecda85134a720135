"""Movie rankings, overall and per genre, with deterministic tie-breaking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from reelstats.operators.genres import explode_distinct_genres, explode_genres
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import (
    OrderedGroups,
    add_row_numbers,
    get_top_n_per_group,
    get_top_n,
)
from reelstats.operators.scores import count_by_score
from reelstats.workspace import stage

# A movie needs strictly more votes than this to qualify for the overall or per-genre ranking.
TOP_RATED_VOTE_THRESHOLD = 10_000
TOP_PER_GENRE_VOTE_THRESHOLD = 5_000


def _build_score_order(*tie_breakers: str) -> list[Column]:
    return [desc("rating_score"), *map(asc_nulls_last, tie_breakers)]


def top_rated(
    cleaned_df: DataFrame,
    limit: int = 10,
    vote_threshold: int = TOP_RATED_VOTE_THRESHOLD,
) -> DataFrame:
    """Return the top-rated movies with over ``vote_threshold`` votes, ordered by ``place``."""
    output_cols = ["title", "rating_score", "year", "rating_count", "genres"]
    order_by = _build_score_order("movie_id", "title", "year", "rating_count", "genres")
    eligible_df = cleaned_df.where(col("rating_count") > vote_threshold).select(
        "movie_id", *output_cols
    )
    return get_top_n(eligible_df, order_by, limit).select("place", *output_cols)


def genre_leaders(
    movie_genres_df: DataFrame, limit: int, *tie_breakers: str
) -> DataFrame:
    """Return the top rows per ``genre_single`` by score, then ID, with their ``rank_in_genre``."""
    order_by = _build_score_order("movie_id", *tie_breakers)
    return get_top_n_per_group(
        movie_genres_df, ["genre_single"], order_by, limit, "rank_in_genre"
    )


def top_per_genre(
    cleaned_df: DataFrame,
    limit: int = 3,
    vote_threshold: int = TOP_PER_GENRE_VOTE_THRESHOLD,
) -> DataFrame:
    """Return each genre's top-rated movies above the vote threshold, ordered by genre and rank."""
    movie_genres_df = explode_genres(
        cleaned_df.where(col("rating_count") > vote_threshold), "genre_single"
    )
    return (
        genre_leaders(movie_genres_df, limit, "title", "year")
        .select("genre_single", "title", "rating_score", "year", "rank_in_genre")
        .orderBy("genre_single", "rank_in_genre")
    )


def get_weighted_top_rated(
    rated_df: DataFrame, limit: int = 100, prior_votes: int = TOP_RATED_VOTE_THRESHOLD
) -> DataFrame:
    """Return the top movies by Bayesian average, adding ``prior_votes`` votes at the global mean.

    This shrinks the scores of movies with few votes toward the mean instead of excluding them.
    """
    votes = col("rating_count").cast("double")
    global_mean = rated_df.agg(avg("rating_score")).scalar()
    weighted_score = (votes * col("rating_score") + prior_votes * global_mean) / (
        votes + prior_votes
    )
    eligible_df = rated_df.where(col("rating_count") > 0).select(
        "movie_id",
        "title",
        "rating_score",
        "rating_count",
        weighted_score.alias("weighted_score"),
    )
    order_by = [
        desc("weighted_score"),
        desc("rating_count"),
        asc_nulls_last("movie_id"),
        asc_nulls_last("title"),
    ]
    return get_top_n(eligible_df, order_by, limit).select("place", *eligible_df.columns)


def get_best_per_genre_year(
    rated_df: DataFrame, vote_threshold: int = TOP_PER_GENRE_VOTE_THRESHOLD
) -> DataFrame:
    """Return the movies tied for first per genre and year, with group size and runner-up score.

    Movies are deduplicated within each group, keeping their highest score.
    """
    group_keys = ["genre", "year"]
    eligible_df = rated_df.where(
        (col("rating_count") > vote_threshold)
        & col("year").isNotNull()
        & col("movie_id").isNotNull()
    )
    movies_df = (
        explode_distinct_genres(eligible_df)
        .groupBy(*group_keys, "movie_id")
        .agg(F.max("rating_score").alias("rating_score"))
    )
    score_counts_df = movies_df.groupBy(*group_keys, "rating_score").count()
    top_scores_df = (
        get_top_n_per_group(score_counts_df, group_keys, [desc("rating_score")], 2)
        .groupBy(*group_keys)
        .agg(
            F.max("rating_score").alias("rating_score"),
            F.max(when(col("place") == 2, col("rating_score"))).alias(
                "runner_up_score"
            ),
        )
        .join(
            score_counts_df.groupBy(*group_keys).agg(
                F.sum("count").alias("contenders")
            ),
            group_keys,
        )
    )
    return join_lookup(movies_df, top_scores_df, [*group_keys, "rating_score"]).select(
        *group_keys, "movie_id", "rating_score", "contenders", "runner_up_score"
    )


def rank_catalog(rated_df: DataFrame) -> DataFrame:
    """Rank all rated rows by descending score. ``place`` is unique; ties share a ``score_rank``."""
    score_counts_df = count_by_score(rated_df).withColumn("everything", lit(True))
    cumulative_df = (
        OrderedGroups.of(score_counts_df, ["everything"], "rating_score")
        .with_totals("copies")
        .rows
    )
    higher_count = col("copies_total") - col("copies_before") - col("copies")
    score_ranks_df = stage(
        cumulative_df.select("rating_score", (higher_count + 1).alias("score_rank"))
    )
    ranked_df = join_lookup(
        rated_df.select("movie_id", "rating_score", "rating_count"),
        score_ranks_df,
        ["rating_score"],
    )
    order_by = [
        desc("rating_score"),
        desc_nulls_last("rating_count"),
        asc_nulls_last("movie_id"),
    ]
    return add_row_numbers(ranked_df, order_by, "place").select(
        "place", *ranked_df.columns
    )
