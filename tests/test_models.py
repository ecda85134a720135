"""Evaluate models on holdout rows or on synthetic data with a known structure."""

import logging
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import mode

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, substring_index

from reelstats.models import forecast, genre, regression, segmentation, segments, topics
from reelstats.operators.cleaning import rated
from reelstats.plans import models
from reelstats.sources.tables import GENRE_SPELLINGS, MOVIES, STOP_WORDS, WEB_REQUESTS
from tests.support import (
    assert_rows,
    make_dataframe,
    filter_rated,
    get_shuffle_file_sizes,
    read_stored_rows,
)

HOLDOUT_PREDICATE = "movie_id % 5 = 0"


def split_labels(data_dir, get_label):
    """Return the training labels and a (movie_id, label) pair for each holdout or unlabeled row."""
    train_labels, inference_rows = [], []
    for row in read_stored_rows(data_dir, MOVIES):
        label = get_label(row)
        if label is not None and (row["movie_id"] is None or row["movie_id"] % 5):
            train_labels.append(label)
        else:
            inference_rows.append((row["movie_id"], label))
    return train_labels, inference_rows


def make_range_check(column, min_value, max_value):
    def get_value_in_range(row):
        return (
            row[column]
            if row[column] is not None and min_value <= row[column] <= max_value
            else None
        )

    return get_value_in_range


def held_out(predictions, inference_rows):
    """Assert that exactly `inference_rows` were scored; return holdout labels and predictions."""
    rows = predictions.collect()
    assert_rows([row[:2] for row in rows], inference_rows)
    assert all(row[2] is not None for row in rows)
    return np.array([row[1:] for row in rows if row[1] is not None]).T


def test_genre_model_beats_majority_baseline_and_logs_metrics(
    spark, sample_dir, caplog
):
    canonical_genres = {
        row["genre"] for row in read_stored_rows(sample_dir, GENRE_SPELLINGS)
    }

    def get_primary_genre(row):
        first = (row["genres"] or "").split("/")[0]
        return first if first in canonical_genres else None

    train_labels, inference_rows = split_labels(sample_dir, get_primary_genre)
    with caplog.at_level(logging.INFO, "reelstats"):
        actual, predicted = held_out(
            models.predict_genre(spark, sample_dir), inference_rows
        )
    accuracy = np.mean(actual == predicted)
    baseline = np.mean(actual == mode(train_labels))
    assert set(predicted) <= set(train_labels) and accuracy >= baseline + 0.3
    assert f"'accuracy': {accuracy}, 'baseline_accuracy': {baseline}" in caplog.text


def get_logged_metrics(caplog, *names):
    """Parse the named metric values from the captured log."""
    return [
        float(regex.search(rf"'{name}': ([0-9.e-]+)", caplog.text)[1]) for name in names
    ]


def test_year_model_beats_mode_baseline_and_logs_metrics(spark, sample_dir, caplog):
    train_labels, inference_rows = split_labels(
        sample_dir, make_range_check("year", 1888, 2100)
    )
    with caplog.at_level(logging.INFO, "reelstats"):
        actual, predicted = held_out(
            models.predict_year(spark, sample_dir), inference_rows
        )
    errors = [
        np.abs(actual - estimate).mean()
        for estimate in (predicted, np.bincount(train_labels).argmax())
    ]
    assert errors[0] <= 0.6 * errors[1]
    assert get_logged_metrics(
        caplog, "mean_absolute_error", "baseline_error"
    ) == pytest.approx(errors)


def test_score_model_beats_mean_baseline_and_logs_metrics(spark, sample_dir, caplog):
    train_labels, inference_rows = split_labels(
        sample_dir, make_range_check("rating_score", 0, 10)
    )
    with caplog.at_level(logging.INFO, "reelstats"):
        actual, predicted = held_out(
            models.predict_score(spark, sample_dir), inference_rows
        )
    errors = [
        np.mean((actual - estimate) ** 2) ** 0.5
        for estimate in (predicted, np.mean(train_labels))
    ]
    assert errors[0] <= 0.85 * errors[1]
    assert get_logged_metrics(
        caplog, "root_mean_squared_error", "baseline_error"
    ) == pytest.approx(errors)


def test_forecast_beats_previous_week_baseline_and_logs_metrics(
    spark, sample_dir, caplog
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    visits = (
        x
        for x in read_stored_rows(data_dir, WEB_REQUESTS)
        if x["url_path"] == "/api/count"
    )
    timestamps = {visit["request_id"]: visit["requested_at"] for visit in visits}
    counts = Counter(
        x.replace(minute=0, second=0, microsecond=0) for x in timestamps.values()
    )
    start = max(counts).replace(hour=0) - timedelta(days=6)
    hours = [start + timedelta(hours=n) for n in range(-168, 336)]
    previous_week, actual = np.array([counts[hour] for hour in hours[:336]]).reshape(
        2, 168
    )
    with caplog.at_level(logging.INFO, "reelstats"):
        rows = models.visit_forecast(spark, data_dir).collect()
    assert [row[:2] for row in rows] == list(zip(hours[168:], [*actual, *[None] * 168]))
    predicted = np.array([row.predicted_visits for row in rows])
    errors = [
        np.mean((actual - estimate) ** 2) ** 0.5
        for estimate in (predicted[:168], previous_week)
    ]
    assert predicted.min() >= 0 and errors[0] <= 0.85 * errors[1]
    assert get_logged_metrics(
        caplog, "root_mean_squared_error", "baseline_error"
    ) == pytest.approx(errors)


def test_each_week_is_forecast_from_earlier_visits_only(spread_out):
    def get_predictions(*days):
        visits = [
            {
                "request_id": n,
                "requested_at": datetime(2025, 3, day, 2),
                "url_path": "/api/count",
            }
            for n, day in enumerate(days)
        ]
        forecast_df = forecast.forecast_visits(
            make_dataframe(spread_out, visits * 2, WEB_REQUESTS)
        ).rows
        return [row.predicted_visits for row in forecast_df.collect()]

    first_week_only = get_predictions(9, 12)
    assert first_week_only[:168] == [None] * 168 and sum(first_week_only[168:]) > 0
    assert get_predictions(5, 5, 9, 9, 9, 12)[:168] == pytest.approx(
        [0, 0, 2, *[0] * 21] * 7
    )


@pytest.mark.parametrize(
    ("predict", "target", "lowest", "highest"),
    [
        (regression.predict_year, "year", 1888, 2100),
        (regression.predict_score, "rating_score", 0, 10),
    ],
)
def test_regression_does_not_leak_holdout_labels(
    spread_out, awkward_dir, predict, target, lowest, highest
):
    movies = MOVIES.read(spread_out, awkward_dir)
    relabeled = movies.withColumn(
        target, expr(f"if({HOLDOUT_PREDICATE}, {highest}, {target})")
    )
    first, second = (predict(df).rows.collect() for df in (movies, relabeled))
    assert all(lowest <= row[2] <= highest for row in first)
    assert_rows([row[::2] for row in first], [row[::2] for row in second])


def test_genre_model_does_not_leak_holdout_labels(spread_out, awkward_dir):
    movies, spellings = (
        table.read(spread_out, awkward_dir) for table in (MOVIES, GENRE_SPELLINGS)
    )
    relabeled = movies.withColumn(
        "genres", expr(f"if({HOLDOUT_PREDICATE}, '喜剧', genres)")
    )
    first, second = (
        genre.predict_genre(df, spellings).rows for df in (movies, relabeled)
    )
    assert_rows(first.drop("known_genre"), second.drop("known_genre"))


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], (None, None, None)),
        ([{"genres": "a", "year": 2000, "rating_score": 7.0}], ("a", 2000, 7.0)),
        (
            [
                {"year": 2000},
                {"year": 2002},
                {"rating_score": 6.0},
                {"rating_score": 7.0},
            ],
            (None, 2001, 6.5),
        ),
    ],
    ids=["no training rows", "one training row", "training rows without clues"],
)
def test_predictions_for_row_with_all_null_features(spark, training, expected):
    movies = make_dataframe(spark, [*training, {"movie_id": 5}])
    spellings = make_dataframe(
        spark, [{"spelling": "a", "genre": "a"}], GENRE_SPELLINGS
    )
    results = (
        genre.predict_genre(movies, spellings),
        regression.predict_year(movies),
        regression.predict_score(movies),
    )
    assert (
        tuple(result.rows.where(HOLDOUT_PREDICATE).first()[2] for result in results)
        == expected
    )


def compute_cluster_quality(movies):
    """Return the fraction of movies nearest their own centroid and the unexplained variance ratio."""
    matrix = np.array([row[1:] for row in movies], dtype=float)
    points = np.column_stack([matrix[:, 0], matrix[:, 1], np.log1p(matrix[:, 2])])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids, assignments = np.unique(matrix[:, 3], return_inverse=True)
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance = ((points - centroids[assignments]) ** 2).sum() / (
        points**2
    ).sum()
    return np.mean(distances.argmin(axis=1) == assignments), unexplained_variance


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_stable(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    movies = models.movie_segments(spark, data_dir).collect()
    expected = [
        (row["movie_id"], row["year"], row["rating_score"], row["rating_count"])
        for row in filter_rated(read_stored_rows(data_dir, MOVIES))
        if make_range_check("year", 1888, 2100)(row)
        and make_range_check("rating_count", 0, np.inf)(row) is not None
    ]
    assert_rows([row[:4] for row in movies], expected)
    nearest_centroid_ratio, unexplained_variance = compute_cluster_quality(movies)
    assert nearest_centroid_ratio >= 0.97 and unexplained_variance <= 0.37


def test_identical_movies_form_one_cluster(spark):
    movie = {"year": 2000, "rating_score": 7.1, "rating_count": 99}
    result = segments.cluster_movies(rated(make_dataframe(spark, [movie] * 3)))
    assert_rows(result.centres, [(0, 3, 2000.0, 7.1, 99.0)])


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    vocabularies = [[f"{prefix}{n}" for n in range(12)] for prefix in ("sea", "war")]
    vocabularies.append(
        [chr(0x4E00 + 2 * n) + chr(0x4E01 + 2 * n) + "的" for n in range(12)]
    )
    movies = [
        {
            "movie_id": n % 300,
            "summary": "The " + " ".join(rng.sample(vocabularies[n % 3], 5)),
        }
        for n in range(400)
    ]
    movies += [{}, {"movie_id": 999, "summary": ""}, {"summary": "sea1 war1"}]
    stop_words = make_dataframe(spark, [{"word": "THE"}, {"word": "的"}], STOP_WORDS)
    result = topics.fit_summary_topics(
        make_dataframe(spark, movies), stop_words, count=3
    )

    dominant_topic = max_by("topic", "share")
    movie_topics = (
        result.mixes.groupBy("movie_id").agg(dominant_topic, F.sum("share")).collect()
    )
    assert len(movie_topics) == 300 and all(
        total == pytest.approx(1) for _, _, total in movie_topics
    )
    matches = {(movie_id % 3, topic) for movie_id, topic, _ in movie_topics}
    assert len(matches) == len({topic for _, topic in matches}) == 3
    vocabulary_by_topic = {
        topic: vocabularies[true_topic] for true_topic, topic in matches
    }
    for topic, _, term, _ in result.terms.collect():
        assert term in [word.removesuffix("的") for word in vocabulary_by_topic[topic]]


def test_topic_model_recovers_topic_with_only_rare_terms(spark):
    rng = random.Random(8)
    vocabularies = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("abc", (600, 600, 300))
    ]
    texts = [rng.sample(vocabularies[n % 2], 30) for n in range(1600)]
    texts += [rng.sample(vocabularies[2], 30) for _ in range(150)]
    ranked_terms = [term for term, _ in Counter(sum(texts, [])).most_common()]
    assert not set(ranked_terms[:1000]) & set(vocabularies[2])
    movies = make_dataframe(
        spark, [{"movie_id": n, "summary": " ".join(x)} for n, x in enumerate(texts)]
    )
    result = topics.fit_summary_topics(
        movies, make_dataframe(spark, [], STOP_WORDS), count=3
    )
    assert {row.term for row in result.terms.where("topic = 2").collect()} <= set(
        vocabularies[2]
    )
    rare_topic_movies = result.mixes.where("topic = 2 and share > 0.5").select(
        "movie_id"
    )
    assert_rows(rare_topic_movies, [(n,) for n in range(1600, 1750)])


def test_topics_correlate_with_genres_on_sample_data(spark, sample_dir):
    dominant_topics = (
        models.summary_topics(spark, sample_dir)
        .groupBy("movie_id")
        .agg(max_by("topic", "share").alias("topic"))
    )
    movies = (
        MOVIES.read(spark, sample_dir)
        .join(dominant_topics, "movie_id")
        .dropna(subset="genres")
    )
    pairs = movies.select(
        "topic", substring_index("genres", "/", 1).alias("genre")
    ).toPandas()
    counts = pairs.value_counts()
    assert (
        counts.groupby("topic").max().sum() >= 1.8 * counts.groupby("genre").sum().max()
    )


def test_movie_with_only_out_of_vocabulary_terms_gets_topic_distribution(spread_out):
    texts = ["sea storm", "sea storm", "war", "war", "unheard"]
    movies = make_dataframe(
        spread_out, [{"movie_id": n, "summary": text} for n, text in enumerate(texts)]
    )
    result = topics.fit_summary_topics(
        movies, make_dataframe(spread_out, [], STOP_WORDS), count=2
    )
    assert_rows(
        result.mixes.groupBy("movie_id").sum("share"), [(n, 1.0) for n in range(5)]
    )


def test_topics_are_independent_of_block_size_and_clean_up_shuffle_files(
    spark, monkeypatch
):
    rng = random.Random(9)
    vocabularies = [[f"{prefix}{n}" for n in range(40)] for prefix in "abc"]
    texts = [
        " ".join(rng.sample(vocabularies[n % 3], 3 + n % 9)) for n in range(300)
    ] + ["alone"]
    movies = make_dataframe(
        spark, [{"movie_id": n, "summary": text} for n, text in enumerate(texts)]
    )
    single_block = topics.fit_summary_topics(
        movies, make_dataframe(spark, [], STOP_WORDS), count=3, steps=2
    )
    monkeypatch.setattr("reelstats.operators.terms._TEXT_PER_PART", 2000)
    existing_files = get_shuffle_file_sizes(spark)
    multi_block = topics.fit_summary_topics(
        movies, make_dataframe(spark, [], STOP_WORDS), count=3, steps=2
    )
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        < 5000
    )
    assert_rows(multi_block.terms, single_block.terms)
    assert_rows(multi_block.mixes, single_block.mixes)


CHARACTERS = [chr(code) for code in [*range(0x4E00, 0x4E00 + 600), 0x20078]]


def make_random_clauses(lengths, count):
    rng = random.Random(7)
    vocabulary = [
        "".join(rng.choices(CHARACTERS, k=rng.choice(lengths))) for _ in range(500)
    ]
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    return [rng.choices(vocabulary, weights, k=rng.randint(1, 9)) for _ in range(count)]


@pytest.mark.parametrize(
    "lengths", [[1, 2, 2, 3, 4], [1, 2, 2, 3, 4, 5, 6, 7, 8, 11]], ids=max
)
def test_segmentation_recovers_synthetic_vocabulary(spread_out, lengths):
    clauses = make_random_clauses(lengths, 6000)
    movies = [{"summary": "".join(clause) + "。ok"} for clause in clauses] + [
        {},
        {"summary": ""},
    ]
    actual = Counter(
        dict(
            segmentation.segmented_word_count(
                make_dataframe(spread_out, movies)
            ).collect()
        )
    )
    expected = Counter(word for clause in clauses for word in clause)
    matched_count = (actual & expected).total()
    assert (
        matched_count >= 0.97 * expected.total()
        and matched_count >= 0.97 * actual.total()
    )
    for length in set(lengths) - {1}:
        expected_for_length = Counter(
            {word: count for word, count in expected.items() if len(word) == length}
        )
        assert (
            actual & expected_for_length
        ).total() >= 0.85 * expected_for_length.total()


@pytest.mark.parametrize("clause_count", [8000, 80_000])
def test_segmentation_detects_rare_word_in_small_and_large_corpora(spark, clause_count):
    clauses = make_random_clauses([1, 2, 2, 3, 4], clause_count)
    rare_word = "".join(CHARACTERS[5:8])
    for clause in clauses[:6]:
        clause.insert(1, rare_word)
    movies = make_dataframe(spark, [{"summary": "".join(clause)} for clause in clauses])
    assert dict(segmentation.segmented_word_count(movies).collect())[rare_word] == 6


def test_segmentation_counts_every_han_character_once(spark, awkward_dir):
    text = "".join(
        row["summary"] or "" for row in read_stored_rows(awkward_dir, MOVIES)
    )
    movies = MOVIES.read(spark, awkward_dir)
    counts = segmentation.segmented_word_count(movies).collect()
    counted_chars = "".join(word * count for word, count in counts)
    assert Counter(counted_chars) == Counter(regex.findall(r"\p{Han}", text))


@pytest.mark.parametrize(
    "query",
    [
        models.predict_genre,
        models.predict_year,
        models.predict_score,
        models.movie_segments,
        models.director_year_effects,
        models.summary_topics,
        models.segmented_word_count,
        models.visit_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
