"""Score distributions within each genre.

All operators pre-aggregate to counts per genre and score, so large genres cause no skew after
that aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from reelstats.functions.numbers import weighted_mean
from reelstats.operators.genres import explode_distinct_genres
from reelstats.operators.iteration import iterate_until_converged
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups
from reelstats.operators.scores import count_by_score
from reelstats.workspace import stage

# Widens the clipping bounds slightly so rounding error cannot discard a score on the boundary.
_BIN_EDGE_TOLERANCE = 1 + 1e-10


def rank_within_genres(rated: DataFrame) -> DataFrame:
    """Return each film's rank per genre, the fraction of lower scores and the genre mean."""
    genre_scores = explode_distinct_genres(rated).select(
        "genre", "movie_id", "rating_score"
    )
    score_counts = count_by_score(genre_scores, "genre").withColumn(
        "points", col("rating_score") * col("copies")
    )
    cumulative = OrderedGroups.of(score_counts, ["genre"], "rating_score").with_totals(
        "copies", "points"
    )
    lower_count = col("copies_before")
    total_count = col("copies_total")
    score_ranks = cumulative.rows.select(
        "genre",
        "rating_score",
        (total_count - lower_count - col("copies") + 1).alias("score_rank"),
        (lower_count / total_count).alias("better_than"),
        (col("points_total") / total_count).alias("genre_mean"),
    )
    return join_lookup(genre_scores, stage(score_ranks), ["genre", "rating_score"])


def compute_genre_score_distribution(
    rated: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact percentiles, without interpolation, and the vote-weighted mean per genre."""
    score = col("rating_score")
    votes = col("rating_count")
    score_counts = (
        explode_distinct_genres(rated)
        .groupBy("genre", "rating_score")
        .agg(
            count("*").alias("copies"),
            F.sum(when(votes > 0, votes.cast("double"))).alias("votes"),
        )
    )
    cumulative_count = col("copies_before") + col("copies")
    percentile_aggs = (
        F.min(when(100 * cumulative_count >= pct * col("copies_total"), score)).alias(
            f"p{pct}"
        )
        for pct in percentiles
    )
    cumulative = OrderedGroups.of(score_counts, ["genre"], "rating_score").with_totals(
        "copies"
    )
    return cumulative.rows.groupBy("genre").agg(
        F.sum("copies").alias("movie_count"),
        *percentile_aggs,
        weighted_mean(score, col("votes")).alias("vote_weighted_rating"),
    )


def clipped_genre_stats(rated: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each genre's sigma-clipped mean, iterating until no outliers remain.

    An outlier lies more than ``deviations`` sample standard deviations from the mean of the
    remaining scores. These always form an interval, so the state per genre is just its two bounds.
    """
    if deviations < 1:
        raise ValueError(
            "A band of less than one standard deviation can discard every score"
        )
    score_counts = stage(count_by_score(explode_distinct_genres(rated), "genre"))
    score = col("rating_score")
    frequency = col("copies")
    kept_count = col("kept_count")
    mean = col("avg_rating")
    min_kept = col("min_kept")
    max_kept = col("max_kept")
    variance = try_divide(col("squares") - kept_count * mean * mean, kept_count - 1)
    stddev = when(
        (min_kept < max_kept) & (variance > 0) & ~isnan(variance), sqrt(variance)
    )
    lower_bound = greatest(min_kept, mean - deviations * _BIN_EDGE_TOLERANCE * stddev)
    upper_bound = least(max_kept, mean + deviations * _BIN_EDGE_TOLERANCE * stddev)
    has_outliers = (col("low") > min_kept) | (col("high") < max_kept)

    def clip_outliers(bounds: DataFrame) -> DataFrame:
        return (
            join_lookup(score_counts, bounds, ["genre"])
            .where(score.between(col("low"), col("high")))
            .groupBy("genre", "movie_count", "clip_rounds")
            .agg(
                F.sum(frequency).alias("kept_count"),
                weighted_mean(score, frequency).alias("avg_rating"),
                F.sum(score * score * frequency).alias("squares"),
                F.min(score).alias("min_kept"),
                F.max(score).alias("max_kept"),
            )
            .withColumns({"low": lower_bound, "high": upper_bound})
            .withColumn("clip_rounds", col("clip_rounds") + has_outliers.cast("int"))
        )

    initial_bounds = score_counts.groupBy("genre").agg(
        F.sum(frequency).alias("movie_count"),
        lit(0).alias("clip_rounds"),
        F.min(score).alias("low"),
        F.max(score).alias("high"),
    )
    return iterate_until_converged(
        initial_bounds, clip_outliers, has_outliers, steps_per_check=4
    ).select(
        "genre",
        "movie_count",
        "kept_count",
        "clip_rounds",
        "avg_rating",
        "min_kept",
        "max_kept",
    )
