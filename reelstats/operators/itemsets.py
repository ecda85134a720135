"""Frequent itemset mining over genres and countries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    posexplode,
    size,
    sort_array,
)

from reelstats.functions.lists import (
    LIST_DELIMITER,
    after,
    split_distinct,
    prefix_items,
)
from reelstats.functions.numbers import sum_or_zero
from reelstats.operators.joins import join_lookup
from reelstats.workspace import RollingStage, stage


def frequent_tag_sets(
    rated: DataFrame, min_per_mille: int = 5, min_rows: int = 5
) -> DataFrame:
    """Find tag sets with support of at least ``min_per_mille`` per 1,000 rows and ``min_rows`` rows.

    Itemsets are extended one tag at a time in sorted order, and infrequent ones are pruned, so a
    row with many tags is never exploded into all its subsets. Identical lists are pre-aggregated.
    """
    tags = concat(
        prefix_items(split_distinct("genres"), "genre:"),
        prefix_items(split_distinct("countries"), "country:"),
    )
    baskets = stage(
        rated.groupBy("genres", "countries")
        .agg(count("*").alias("movie_count"), F.sum("rating_score").alias("score_sum"))
        .select(sort_array(tags).alias("later_tags"), "movie_count", "score_sum")
    )
    total_rows = baskets.agg(sum_or_zero("movie_count")).first()[0]
    support = col("movie_count")
    is_frequent = (support >= min_rows) & (support * 1000 >= min_per_mille * total_rows)

    prefixes = baskets.withColumn("tags", lit(None).cast("string"))
    levels, rolling_stage = [], RollingStage()
    while True:
        candidates = _extend_itemsets(prefixes)
        frequent = stage(_aggregate_totals(candidates, "tags").where(is_frequent))
        levels.append(frequent.withColumn("tag_count", lit(len(levels) + 1)))
        # Apriori property: a frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if frequent.count() <= len(levels):
            break
        extendable = join_lookup(
            candidates.where(size("later_tags") > 0), frequent, ["tags"], "left_semi"
        )
        prefixes = rolling_stage.advance(
            _aggregate_totals(extendable, "tags", "later_tags")
        )
    return reduce(DataFrame.unionByName, levels).select(
        "tags",
        "tag_count",
        "movie_count",
        (col("score_sum") / support).alias("avg_rating"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(
        "*", posexplode("later_tags").alias("position", "tag")
    ).select(
        concat_ws(LIST_DELIMITER, "tags", "tag").alias("tags"),
        after("later_tags", col("position")).alias("later_tags"),
        "movie_count",
        "score_sum",
    )


def _aggregate_totals(itemsets: DataFrame, *keys: str) -> DataFrame:
    return itemsets.groupBy(*keys).agg(
        F.sum("movie_count").alias("movie_count"), F.sum("score_sum").alias("score_sum")
    )
