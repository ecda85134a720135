"""Test iterative algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, permutations
from statistics import mean, variance

import numpy as np
import pytest

from reelstats.models.effects import director_year_effects
from reelstats.operators.cleaning import rated
from reelstats.operators.components import connected_components
from reelstats.operators.directors import director_influence
from reelstats.operators.distributions import clipped_genre_stats
from reelstats.operators.itemsets import frequent_tag_sets
from reelstats.plans import genres, rankings
from reelstats.sources.tables import MOVIES
from tests import awkward
from tests.support import (
    assert_rows,
    make_dataframe,
    listed,
    filter_rated,
    scores_by_genre,
    read_stored_rows,
)


def test_long_shuffled_chain_and_large_star_each_form_one_component(spread_out):
    chain = random.Random(1).sample(range(300), 300)
    star = [(leaf, 900) for leaf in range(500, 900)]
    edges_df = spread_out.createDataFrame(
        [*pairwise(chain), *star, (999, 999)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in range(501, 901)
    ]
    assert_rows(connected_components(edges_df, "a", "b"), expected)


def test_merges_components_across_edge_batches(spread_out, monkeypatch):
    monkeypatch.setattr("reelstats.operators.components._LINKS_PER_LOT", 100)
    chain = random.Random(1).sample(range(300), 300)
    star = [(leaf, 900) for leaf in range(500, 900)]
    edges = [*pairwise(chain), *star, *star[:90], (999, 999), (None, 7), (None, None)]
    edges_df = spread_out.createDataFrame(edges, "a long, b long")
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in range(501, 901)
    ]
    assert_rows(connected_components(edges_df, "a", "b"), expected)


def test_long_chain_in_one_batch_runs_no_more_jobs_than_single_edge(spark):
    def count_spark_jobs(n_nodes):
        chain = [
            f"{node:03}" for node in random.Random(1).sample(range(n_nodes), n_nodes)
        ]
        edges_df = spark.createDataFrame([*pairwise(chain)] * 2, "a string, b string")
        sc = spark.sparkContext
        job_group = f"chain of {n_nodes}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            components_df = connected_components(edges_df, "a", "b")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert_rows(components_df, [(node, "000") for node in chain if node != "000"])
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(100) <= count_spark_jobs(2)


def reference_clip_stats(scores):
    retained, iterations = [Fraction(str(score)) for score in scores], 0
    while len(retained) > 1:
        mean_score, max_squared_deviation = mean(retained), 9 * variance(retained)
        inliers = [
            score
            for score in retained
            if (score - mean_score) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(scores),
        len(retained),
        iterations,
        float(mean(retained)),
        float(min(retained)),
        float(max(retained)),
    )


def test_sigma_clipping_matches_exact_arithmetic(spread_out):
    rng = random.Random(2)
    scores = {
        "lone": [3.3],
        "constant": [0.1] * 30,
        "on the edge": [9.7, 9.9] + [9.8] * 17,
        "constant once clipped": [0.0] + [7.7] * 40,
        "peeled one by one": [5.0, 5.1] * 10 + [10.0**power for power in range(1, 11)],
        "bell": [round(rng.gauss(6.5, 1.2), 1) for _ in range(900)] + [0.0] * 9,
    }
    movies = [
        {"genres": f"{genre}//{genre}", "rating_score": score}
        for genre, values in scores.items()
        for score in [*values, None, float("nan")]
    ]
    expected = [
        (genre, *reference_clip_stats(values)) for genre, values in scores.items()
    ]
    assert_rows(
        clipped_genre_stats(rated(make_dataframe(spread_out, movies))), expected
    )


def test_sigma_clipping_on_sample_tables(spark, sample_dir):
    scores = scores_by_genre(read_stored_rows(sample_dir, MOVIES))
    expected = [
        (genre, *reference_clip_stats(values)) for genre, values in scores.items()
    ]
    assert_rows(genres.clipped_genre_stats(spark, sample_dir), expected)


def test_frequent_tag_sets_avoids_subset_explosion_for_row_with_many_tags(spark):
    genre_names = [f"g{index}" for index in range(40)]
    movies = [
        {"genres": genre_text, "rating_score": 5.0}
        for genre_text in [*genre_names * 5, "/".join(genre_names)]
    ]
    expected = [(f"genre:{name}", 1, 6, 5.0) for name in genre_names]
    assert_rows(frequent_tag_sets(make_dataframe(spark, movies)), expected)


def assert_influence_solves_its_equations(result_df, movies):
    movie_ids_by_pair = defaultdict(set)
    for row in movies:
        for pair in permutations(listed(row.get("directors")), 2):
            if row["movie_id"] is not None:
                movie_ids_by_pair[pair].add(row["movie_id"])
    directors = sorted({director for director, _ in movie_ids_by_pair})
    weights = np.array(
        [[len(movie_ids_by_pair.get((a, b), ())) for b in directors] for a in directors]
    )
    expected_pagerank = np.linalg.solve(
        np.eye(len(directors)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(directors), 0.15),
    )
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == list(
        zip(directors, (weights > 0).sum(axis=1))
    )
    assert [row.influence for row in actual] == pytest.approx(
        expected_pagerank, rel=1e-7
    )


def test_influence_matches_pagerank_on_chain_star_and_edge_cases(spread_out):
    movies = awkward.tables()["movies"]
    movies += [{"movie_id": 1000 + n, "directors": f"P{n}/P{n + 1}"} for n in range(30)]
    movies += [{"movie_id": 2000 + n, "directors": f"Hub/L{n}"} for n in range(200)]
    assert_influence_solves_its_equations(
        director_influence(make_dataframe(spread_out, movies)), movies
    )


def test_influence_matches_pagerank_on_sample_tables(spark, sample_dir):
    result_df = rankings.director_influence(spark, sample_dir)
    assert_influence_solves_its_equations(
        result_df, read_stored_rows(sample_dir, MOVIES)
    )


@pytest.mark.parametrize("max_dense_years", [512, 3], ids=["elimination", "iteration"])
def test_effects_match_ridge_regression_solution(spark, max_dense_years):
    movies = awkward.tables()["movies"]
    training_rows = [
        row
        for row in filter_rated(movies)
        if row["year"] is not None and row["directors"]
    ]
    factors = [
        [("directors", row["directors"]), ("year", str(row["year"]))]
        for row in training_rows
    ]
    counts = Counter(level for pair in factors for level in pair)
    levels = sorted(counts)
    design = np.array(
        [[level in pair for level in levels] for pair in factors], dtype=float
    )
    scores = np.array([row["rating_score"] for row in training_rows])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (scores - scores.mean())
    )
    result_df = director_year_effects(
        rated(make_dataframe(spark, movies)), max_dense_years=max_dense_years
    )
    actual = sorted(result_df.collect())
    assert [row[:3] for row in actual] == [(*level, counts[level]) for level in levels]
    assert [row.adjusted_score for row in actual] == pytest.approx(
        scores.mean() + effects, abs=1e-7
    )


@pytest.mark.parametrize(
    "compute", [clipped_genre_stats, director_influence, director_year_effects]
)
def test_empty_input_returns_empty_result(spark, compute):
    assert_rows(compute(rated(make_dataframe(spark, [{}]))), [])
