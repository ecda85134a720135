"""Approximate aggregations that use fixed memory per task and shuffle only small summaries."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    sequence,
    spark_partition_id,
    sqrt,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from reelstats.functions.columns import aggregate_to_rows, record, nan_to_null
from reelstats.functions.numbers import sum_or_zero, uniform_hash
from reelstats.operators.genres import explode_distinct_genres
from reelstats.operators.ordered import get_top_n_per_group
from reelstats.operators.scores import count_by_score
from reelstats.operators.visits import filter_visits
from reelstats.operators.words import explode_words
from reelstats.workspace import checkpoint_rows

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8%.
_SKETCH_BITS = 14
_TASKS_PER_MERGE = 256


def _merge_group_key() -> Column:
    """Return a grouping key for a two-level sketch merge, which limits each task's fan-in."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and HyperLogLog distinct count estimate."""
    partial_aggs, final_aggs = [], []
    for col_index, name in enumerate(df.columns):
        col = nan_to_null(df, name)
        sketch = hll_sketch_agg(when(col.isNotNull(), xxhash64(col)), _SKETCH_BITS)
        partial_aggs += [
            count(col).alias(f"count{col_index}"),
            sketch.alias(f"sketch{col_index}"),
        ]
        final_aggs.append(
            record(
                column_name=name,
                value_count=sum_or_zero(f"count{col_index}"),
                approx_distinct=hll_sketch_estimate(
                    hll_union_agg(f"sketch{col_index}", True)
                ),
            )
        )
    partials_df = (
        df.withColumn("_lane", _merge_group_key()).groupBy("_lane").agg(*partial_aggs)
    )
    return aggregate_to_rows(partials_df, final_aggs)


def approx_frequent_words(
    df: DataFrame, text_col: str = "summary", min_share: float = 0.001
) -> DataFrame:
    """Find all words with relative frequency >= ``min_share`` without counting the full vocabulary.

    The error is below a quarter of that share, so no word under half of it is reported. The error
    budget allows an eighth for each merge group's top-k truncation and an eighth for its sketch,
    whose error is at most 3.5 divided by the number of words tracked.
    """
    k = ceil(8 / min_share)
    max_tracked = ceil(8 * 3.5 / min_share)
    top_words = call_function("approx_top_k", F.col("word"), lit(k), lit(max_tracked))
    partials_df = checkpoint_rows(
        explode_words(df, text_col)
        .withColumn("lane", _merge_group_key())
        .groupBy("lane")
        .agg(top_words.alias("leaders"), count("*").alias("words"))
    )
    return (
        partials_df.select(inline("leaders"))
        .groupBy(F.col("item").alias("word"))
        .agg(F.sum("count").alias("approx_count"))
        .withColumn("total_words", partials_df.agg(F.sum("words")).scalar())
        .where(F.col("approx_count") >= 0.75 * min_share * F.col("total_words"))
    )


def approx_visitors(requests_df: DataFrame) -> DataFrame:
    """Return exact visits per day with estimated daily, 7-day and cumulative distinct clients.

    Theta sketches keep the lowest hashes, so estimates depend only on the set of clients and not
    on row order or duplicate rows. The windows run over one sketch per calendar day.
    """
    sketch = theta_sketch_agg("client_id", _SKETCH_BITS)
    merged_sketch = theta_union_agg("clients", _SKETCH_BITS)
    daily_df = (
        filter_visits(requests_df)
        .withColumns(
            {
                "visit_day": F.col("requested_at").cast("date"),
                "lane": _merge_group_key(),
            }
        )
        .groupBy("visit_day", "lane")
        .agg(count("*").alias("visits"), sketch.alias("clients"))
        .groupBy("visit_day")
        .agg(F.sum("visits").alias("visits"), merged_sketch.alias("clients"))
    )

    def estimate_distinct_clients(frame_start: int) -> Column:
        window = Window.orderBy(unix_date("visit_day")).rangeBetween(
            frame_start, Window.currentRow
        )
        return theta_sketch_estimate(merged_sketch.over(window))

    return daily_df.select(
        "visit_day",
        "visits",
        estimate_distinct_clients(Window.currentRow).alias("day_clients"),
        estimate_distinct_clients(-6).alias("week_clients"),
        estimate_distinct_clients(Window.unboundedPreceding).alias("total_clients"),
    )


def sampled_genre_stats(
    rated_df: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate each genre's mean score and standard error by uniform sampling without replacement.

    The rows with the lowest random keys are sampled. Rows with the same genre and score are
    interchangeable, so only their lowest keys are generated, as running sums of exponential
    spacings (Renyi, 1953). The result depends only on the counts and ``seed``, not on partitioning.
    """
    score_counts_df = count_by_score(explode_distinct_genres(rated_df), "genre")
    draw_indices = sequence(lit(0), least("copies", lit(sample_size)) - 1)
    uniform = uniform_hash(lit(seed), "genre", "rating_score", "draw")
    spacing = -log(uniform) / (F.col("copies") - F.col("draw"))
    keyed_df = score_counts_df.select(
        "*", explode(draw_indices).alias("draw")
    ).withColumn(
        "key",
        F.sum(spacing).over(
            Window.partitionBy("genre", "rating_score").orderBy("draw")
        ),
    )
    sample_stats_df = (
        get_top_n_per_group(keyed_df, ["genre"], ["key", "rating_score"], sample_size)
        .groupBy("genre")
        .agg(
            count("*").alias("sample_count"),
            avg("rating_score").alias("approx_rating"),
            stddev_samp("rating_score").alias("deviation"),
        )
    )
    genre_counts_df = score_counts_df.groupBy("genre").agg(
        F.sum("copies").alias("movie_count")
    )
    sample_count = F.col("sample_count")
    movie_count = F.col("movie_count")
    standard_error = F.col("deviation") * sqrt(
        (1 - sample_count / movie_count) / sample_count
    )
    return genre_counts_df.join(sample_stats_df, "genre").select(
        "genre",
        movie_count,
        sample_count,
        "approx_rating",
        when(sample_count == movie_count, 0.0)
        .otherwise(standard_error)
        .alias("standard_error"),
    )
