"""Per-director statistics and the co-director graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    struct,
    when,
)

from reelstats.functions.lists import split_distinct
from reelstats.functions.numbers import sum_or_zero
from reelstats.operators.fixed_point import solve_fixed_point
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage


def director_stats(rated: DataFrame) -> DataFrame:
    """Aggregate row and film counts, mean score, votes, active years and top film per director."""
    movie_id = col("movie_id")
    best_movie = F.min(
        when(movie_id.isNotNull(), struct(-col("rating_score"), movie_id))
    )
    return (
        rated.select("*", explode(split_distinct("directors")).alias("director"))
        .groupBy("director")
        .agg(
            count("*").alias("row_count"),
            count_distinct(movie_id).alias("film_count"),
            avg("rating_score").alias("avg_rating"),
            sum_or_zero("rating_count").alias("vote_sum"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            best_movie["movie_id"].alias("best_movie_id"),
        )
    )


def count_co_director_pairs(movies: DataFrame) -> DataFrame:
    """Return ``director, partner, films``, in both directions, for directors in the same row.

    Pairs are exploded from each row's credits without a self-join, and rows are deduplicated
    first, so neither a prolific director nor a heavily duplicated id causes a row explosion.
    """
    credits = (
        movies.where(col("movie_id").isNotNull())
        .select("movie_id", split_distinct("directors").alias("team"))
        .where(size("team") > 1)
        .distinct()
    )
    return (
        credits.select("*", explode("team").alias("director"))
        .select("*", explode(array_remove("team", col("director"))).alias("partner"))
        .groupBy("director", "partner")
        .agg(count_distinct("movie_id").alias("films"))
    )


def director_influence(movies: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank (mean 1) for directors with co-directors, weighted by shared film count."""
    edges = stage(count_co_director_pairs(movies))
    directors = edges.groupBy("director").agg(
        count("*").alias("partner_count"), F.sum("films").alias("all_films")
    )
    weighted_edges = join_lookup(edges, directors, ["director"]).select(
        col("partner").alias("node"),
        col("director").alias("source"),
        (damping * col("films") / col("all_films")).alias("share"),
    )
    nodes = directors.withColumns(
        {"node": col("director"), "constant": lit(1 - damping)}
    )
    ranks = solve_fixed_point(
        weighted_edges, nodes, contraction=damping, first_guess=1.0
    )
    return ranks.select("director", "partner_count", col("value").alias("influence"))
