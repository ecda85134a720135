"""Check that query plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from reelstats.jobs.change_feed import merge_updates
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups, add_row_numbers
from reelstats.plans import (
    cleaning,
    deliveries,
    genres,
    profiles,
    rankings,
    summaries,
    visits,
)
from reelstats.sources.tables import MOVIE_UPDATES
from tests.support import assert_rows, get_executed_plan, make_dataframe, settings

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spread_out):
    """Return a DataFrame in which two thirds of the rows have key 0 and some have a null key."""
    key = expr("CASE WHEN id % 3 > 0 THEN 0 WHEN id % 5 > 0 THEN id % 100 END").alias(
        "key"
    )
    return spread_out.range(NUM_ROWS, numPartitions=20).select("id", key)


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        for df in (skewed, skewed.fillna(0)):
            joined = join_lookup(df, df.groupBy("key").count(), ["key"])
            assert (
                "skew=true" in get_executed_plan(joined) and joined.count() == NUM_ROWS
            )


def test_row_numbering_distributes_identical_rows_across_partitions(skewed):
    numbered = add_row_numbers(skewed.select("key"), ["key"], "place")
    assert get_max_partition_size(numbered) < NUM_ROWS / 3
    assert_rows(
        numbered, skewed.select("key", row_number().over(Window.orderBy("key")))
    )


def test_ordered_groups_match_window_functions_and_split_hot_key(skewed):
    groups = OrderedGroups.of(skewed, ["key"], "id")
    assert get_max_partition_size(groups.sliced) < NUM_ROWS / 3
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    empties_some_slices = ~col("id").between(1000, NUM_ROWS - 1000)
    actual = groups.with_totals("id").with_previous("id", "previous")
    expected = skewed.select(
        "*",
        F.sum("id").over(ordered_window) - col("id"),
        F.sum("id").over(key_window),
        lag("id").over(ordered_window),
    )
    assert_rows(actual.rows, expected)
    assert_rows(
        groups.where(empties_some_slices).with_next("id", "next").rows,
        skewed.where(empties_some_slices).select("*", lead("id").over(ordered_window)),
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (genres.genre_stats, "ReadSchema: struct<rating_score:double,genres:string>"),
        (genres.genre_stats, r"PushedFilters: \[IsNotNull\(rating_score\)"),
        (rankings.top_rated, r"TakeOrderedAndProject\(limit=10"),
        (rankings.top_rated, r"GreaterThan\(rating_count,10000\)"),
        (rankings.top_per_genre, "WindowGroupLimit.* Partial"),
        (cleaning.one_row_per_film, "WindowGroupLimit.* Partial"),
        (summaries.top_terms_per_genre, "WindowGroupLimit.* Partial"),
        (summaries.summary_keywords, "WindowGroupLimit.* Partial"),
        (summaries.top_words, r"TakeOrderedAndProject\(limit=10"),
    ],
)
def test_pruning_and_pushdown_apply_before_shuffle(spark, awkward_dir, query, expected):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert re.search(expected, plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        profiles.missing_profile,
        profiles.text_profile,
        profiles.column_modes,
        cleaning.clean_audit,
    ],
)
def test_profiles_scan_once(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1


def test_ordinary_csv_files_load_without_a_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        deliveries.csv_load_typed(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query", [visits.visit_numbers, rankings.genre_standing, cleaning.same_film_groups]
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spread_out, awkward_dir, query
):
    result = query(spread_out, awkward_dir)
    expected = result.collect()
    spark_env = spread_out._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spread_out._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows(result, expected)


def test_merge_bounds_rows_per_task_when_finding_new_movies(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "reelstats.jobs.change_feed._ROWS_PER_PARTITION", 200, raising=False
    )
    catalog = make_dataframe(spark, [{"movie_id": n} for n in range(1000)])
    updates = [
        {"update_id": n, "movie_id": n, "removed": False} for n in range(500, 3000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        merged = merge_updates(
            catalog, make_dataframe(spark, updates, MOVIE_UPDATES), str(tmp_path)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert_rows(merged.select("movie_id"), [(n,) for n in range(3000)])
    rows_per_task = (
        merged.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_task.agg(F.max("count")).first()[0] <= 200
