"""Check that estimates stay within their error bounds, even when sketch capacity is exceeded."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, pstdev, stdev

import pytest
from pyspark.sql.functions import expr

from reelstats.operators import sketches
from reelstats.operators.quantiles import compute_quantiles
from reelstats.plans import genres, profiles, summaries, visits
from reelstats.sources.tables import MOVIES, WEB_REQUESTS
from tests.support import assert_rows, make_dataframe, scores_by_genre, read_stored_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_non_missing_values(movies, column):
    values = (row[column] for row in movies if row[column] is not None)
    return [
        value
        for value in values
        if not (isinstance(value, float) and math.isnan(value))
    ]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_profile(spark, data_dir):
    movies = read_stored_rows(data_dir, MOVIES)
    columns = {
        name: get_non_missing_values(movies, name) for name in MOVIES.schema.names
    }
    expected = [
        (name, len(values), about(len(set(values)))) for name, values in columns.items()
    ]
    assert profiles.approx_distinct_profile(spark, data_dir).collect() == expected


def test_distinct_profile_with_high_cardinality_and_many_partitions(spark):
    profile = sketches.approx_distinct_profile(
        spark.range(2_000_000, numPartitions=300)
    )
    assert profile.collect() == [("id", 2_000_000, about(2_000_000))]


def test_quantiles(spark, data_dir):
    movies = read_stored_rows(data_dir, MOVIES)
    rows = profiles.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * 7
    for column, percent, count, estimate in rows:
        values = sorted(get_non_missing_values(movies, column))
        assert count == len(values) and estimate in (values or [None])
        if values:
            target_rank = count * percent / 100
            tolerance = count / 1000 + 1
            assert bisect_left(values, estimate) + 1 - tolerance <= target_rank
            assert target_rank <= bisect_right(values, estimate) + tolerance


def test_quantiles_with_skewed_values_and_many_partitions(spread_out):
    df = spread_out.range(30_000, numPartitions=120).selectExpr(
        "if(id % 3 = 0, -1, id) AS x"
    )
    values = sorted(-1 if n % 3 == 0 else n for n in range(30_000))
    actual = compute_quantiles(df, ["x"], percents=(1, 34, 50, 100)).select(
        "pct", "value"
    )
    assert_rows(
        actual, [(percent, values[300 * percent - 1]) for percent in (1, 34, 50, 100)]
    )


def assert_frequent_words(result, texts):
    counts = Counter(word for text in texts for word in text.split())
    total, rows = counts.total(), result.collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]


def test_frequent_words(spark, data_dir):
    texts = get_non_missing_values(read_stored_rows(data_dir, MOVIES), "summary")
    assert_frequent_words(summaries.approx_frequent_words(spark, data_dir), texts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    text = expr("concat('once', id, ' often', floor(sqrt(pmod(hash(id), 250000))))")
    df = spark.range(400_000, numPartitions=300).select(text.alias("summary"))
    assert_frequent_words(
        sketches.approx_frequent_words(df), df.toArrow()[0].to_pylist()
    )


def test_visitors(spark, data_dir):
    clients_by_day = defaultdict(list)
    for row in read_stored_rows(data_dir, WEB_REQUESTS):
        if row["url_path"] == "/api/count":
            clients_by_day[row["requested_at"].date()].append(row["client_id"])

    def count_clients(last_day, window_days):
        ids_in_window = (
            ids
            for day, ids in clients_by_day.items()
            if 0 <= (last_day - day).days < window_days
        )
        return about(len(set().union(*ids_in_window) - {None}))

    assert sorted(visits.approx_visitors(spark, data_dir).collect()) == [
        (
            day,
            len(clients_by_day[day]),
            count_clients(day, 1),
            count_clients(day, 7),
            count_clients(day, math.inf),
        )
        for day in sorted(clients_by_day)
    ]


def test_duplicate_rows_do_not_change_high_cardinality_visitor_estimates(spark):
    requests = spark.range(300_000).selectExpr(
        "id AS client_id",
        "make_timestamp_ntz(2025, 1, 1 + id % 3, 0, 0, 0) AS requested_at",
        "'/api/count' AS url_path",
    )
    estimates = sorted(sketches.approx_visitors(requests).collect())
    assert [row.total_clients for row in estimates] == [
        about(n * 100_000) for n in (1, 2, 3)
    ]
    with_duplicates = requests.union(requests.sample(0.3, seed=1)).repartition(7)
    assert_rows(
        sketches.approx_visitors(with_duplicates).drop("visits"),
        [(row[0], *row[2:]) for row in estimates],
    )


def test_sampled_means(spark, data_dir):
    scores = scores_by_genre(read_stored_rows(data_dir, MOVIES))
    rows = genres.genre_stats_sampled(spark, data_dir).collect()
    assert sorted(row.genre for row in rows) == sorted(scores)
    for genre, population_size, sample_size, estimate, std_error in rows:
        assert (population_size, sample_size) == (
            len(scores[genre]),
            min(len(scores[genre]), 500),
        )
        std_dev = stdev(scores[genre]) if sample_size < population_size else 0
        assert estimate == pytest.approx(mean(scores[genre]), abs=std_dev / 4 + 1e-9)
        assert std_error == pytest.approx(
            std_dev * math.sqrt(1 / sample_size - 1 / population_size), rel=0.2
        )


def test_sampling_is_uniform_over_identical_rows_and_deterministic(spark):
    genre_names = "/".join(f"g{n}" for n in range(400))
    scores = [1.0] * 10 + [0.0] * 30
    movies = make_dataframe(
        spark, [{"genres": genre_names, "rating_score": score} for score in scores]
    )
    sampled = sketches.sampled_genre_stats(movies, sample_size=20)
    estimates = [row.approx_rating for row in sampled.collect()]
    assert mean(estimates) == pytest.approx(0.25, abs=0.012)
    assert pstdev(estimates) == pytest.approx(
        stdev(scores) * math.sqrt(1 / 20 - 1 / 40), rel=0.12
    )
    assert_rows(
        sketches.sampled_genre_stats(movies.repartition(3), sample_size=20), sampled
    )
