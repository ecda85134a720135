"""Counts, averages and histograms of rating scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from reelstats.functions.columns import nan_to_null
from reelstats.functions.numbers import rounded_mean

# Inclusive upper bound of each vote band; the last band is unbounded.
VOTE_BAND_LIMITS = (100, 1000, 5000, 10000)


def count_by_score(df: DataFrame, *group_keys: str) -> DataFrame:
    """Count rows per key and score as ``copies``; the score is null for unrated rows.

    Scores have low cardinality, so partial aggregation keeps the shuffle small even for hot keys.
    Also supports streaming DataFrames.
    """
    score = nan_to_null(df, "rating_score").alias("rating_score")
    return df.groupBy(*group_keys, score).agg(count("*").alias("copies"))


def count_and_mean_aggs(weight: Column) -> list[Column]:
    """Build frequency-weighted ``movie_count`` and ``avg_rating`` (two decimals) aggregates."""
    return [
        F.sum(weight).alias("movie_count"),
        rounded_mean(col("rating_score"), weight).alias("avg_rating"),
    ]


def compute_score_vote_histogram(movies_df: DataFrame) -> DataFrame:
    """Count rows per vote band and integer score band (0-9), with their share of the vote band."""
    votes = col("rating_count")
    score = nan_to_null(movies_df, "rating_score")
    vote_band = when(votes.isNull() | (votes < 1), "none")
    lower = 1
    for upper in VOTE_BAND_LIMITS:
        vote_band = vote_band.when(votes <= upper, f"{lower}-{upper}")
        lower = upper + 1
    score_band = (
        when(score < 0, 0).when(score >= 9, 9).otherwise(floor(score)).cast("int")
    )
    band_total = F.sum("row_count").over(Window.partitionBy("vote_band"))
    return (
        movies_df.groupBy(
            vote_band.otherwise(f"{lower}+").alias("vote_band"),
            score_band.alias("score_band"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn("band_share", col("row_count") / band_total)
    )
