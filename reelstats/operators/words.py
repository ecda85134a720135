"""Word and Han character bigram frequencies for a text column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
)

from reelstats.functions.columns import column
from reelstats.functions.text import han_pairs, words


def explode_words(df: DataFrame, text_col: str) -> DataFrame:
    """Cast ``text_col`` to string and explode it into one ``word`` row per occurrence."""
    return df.select(explode(words(column(text_col).cast("string"))).alias("word"))


def count_words(df: DataFrame, text_col: str = "summary") -> DataFrame:
    """Return unsorted word counts, ignoring null text. Supports streaming input."""
    return (
        explode_words(df, text_col).groupBy("word").agg(count("*").alias("word_count"))
    )


def get_most_frequent_words(
    counts_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Sort by descending count, breaking ties by word. Setting ``limit`` avoids a full sort."""
    sorted_df = counts_df.orderBy(desc("word_count"), "word")
    return sorted_df if limit is None else sorted_df.limit(limit)


def count_han_pairs(df: DataFrame, text_col: str = "summary") -> DataFrame:
    """Count the occurrences of each Han character bigram and the rows that contain it.

    Each row emits both its full and distinct bigram lists, so both counts share one shuffle.
    """
    pairs = col("pairs")
    is_distinct_list = col("list_number") == 1
    return (
        df.select(han_pairs(column(text_col)).alias("pairs"))
        .select(
            posexplode(array(pairs, array_distinct(pairs))).alias(
                "list_number", "pairs"
            )
        )
        .select("list_number", explode(pairs).alias("han_pair"))
        .groupBy("han_pair")
        .agg(
            count_if(~is_distinct_list).alias("pair_count"),
            count_if(is_distinct_list).alias("row_count"),
        )
    )
