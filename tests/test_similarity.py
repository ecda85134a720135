"""Validate plot similarity search against a brute-force all-pairs comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
import regex

from reelstats.operators.similarity import (
    find_candidate_pairs,
    find_similar_movies,
    build_weighted_terms,
)
from reelstats.plans import summaries
from reelstats.sources.tables import MOVIES, STOP_WORDS
from tests import awkward
from tests.support import (
    assert_rows,
    make_dataframe,
    get_shuffle_file_sizes,
    read_stored_rows,
)


def verify_similarities_and_get_sum_ratio(result, movies, stop_words):
    """Verify each cosine similarity and return the ratio of their sum to the exact top-5 sum."""
    stop_terms = {row["word"].lower() for row in stop_words}
    inverted_index = defaultdict(set)
    for row in movies:
        for term in regex.findall(
            r"[\p{L}\p{M}\p{N}]+", (row.get("summary") or "").lower()
        ):
            if term not in stop_terms and row["movie_id"] is not None:
                inverted_index[term].add(row["movie_id"])
    index_by_id = {
        movie_id: index
        for index, movie_id in enumerate(set().union(*inverted_index.values()))
    }
    dot_products = np.zeros((len(index_by_id), len(index_by_id)))
    for movie_ids in inverted_index.values():
        indices = [index_by_id[movie_id] for movie_id in movie_ids]
        dot_products[np.ix_(indices, indices)] += (
            np.log1p(len(index_by_id) / len(movie_ids)) ** 2
        )
    norms = np.sqrt(dot_products.diagonal())
    cosines = dot_products / np.outer(norms, norms) - np.eye(len(index_by_id))

    neighbours = defaultdict(dict)
    for movie_id, similar_id, similarity in result.collect():
        assert similar_id not in neighbours[movie_id]
        assert similarity == pytest.approx(
            cosines[index_by_id[movie_id], index_by_id[similar_id]]
        )
        neighbours[movie_id][similar_id] = similarity
    assert all(
        len(scores) <= 5 and min(scores.values()) >= 0.5
        for scores in neighbours.values()
    )
    top_scores = np.sort(cosines, axis=1)[:, -5:]
    return (
        sum(sum(scores.values()) for scores in neighbours.values())
        / top_scores[top_scores >= 0.5 - 1e-13].sum()
    )


def make_edge_case_catalog():
    """Build movies with short texts, exact and near duplicates, boilerplate and one huge summary."""
    rng = random.Random(4)
    common_terms = [f"c{n}" for n in range(25)]
    template = [f"t{n}" for n in range(12)]
    texts = [rng.sample(common_terms, rng.randint(1, 6)) for _ in range(900)]
    texts += [template] * 50
    texts += [rng.sample(template, 9) for _ in range(150)]
    texts += [[*template, f"own{n // 2}"] for n in range(150)]
    movies = [
        {"movie_id": 1000 + n, "summary": " ".join(text)}
        for n, text in enumerate(texts)
    ]
    movies += [{"movie_id": 999, "summary": f"own{n} c{n} huge{n}"} for n in range(500)]
    return movies + awkward.tables()["movies"]


def test_neighbours_on_edge_case_catalog(spread_out):
    movies = make_edge_case_catalog()
    stop_words = awkward.tables()["stop_words"]
    input_dfs = make_dataframe(spread_out, movies), make_dataframe(
        spread_out, stop_words, STOP_WORDS
    )
    assert (
        verify_similarities_and_get_sum_ratio(
            find_similar_movies(*input_dfs), movies, stop_words
        )
        >= 0.9
    )


def test_candidate_pairs_scale_linearly_with_near_duplicates(spark):
    rng = random.Random(5)
    term_ids = range(30)
    no_stop_words = make_dataframe(spark, [], STOP_WORDS)
    variants = [
        " ".join(f"w{n}" for n in rng.sample(term_ids, 25)) for _ in range(4000)
    ]
    movies = [{"movie_id": n, "summary": text} for n, text in enumerate(variants)]
    subset_pair_count, full_pair_count = (
        find_candidate_pairs(
            build_weighted_terms(make_dataframe(spark, rows), no_stop_words), 0.5, 32
        ).count()
        for rows in (movies[:1000], movies)
    )
    assert full_pair_count < 5 * subset_pair_count
    result = find_similar_movies(make_dataframe(spark, movies[:2000]), no_stop_words)
    assert verify_similarities_and_get_sum_ratio(result, movies[:2000], []) >= 0.9


def test_long_summaries_match_both_long_and_shorter_summaries(spread_out):
    term_ranges = {
        1: range(300),
        2: range(40, 330),
        3: range(50, 240),
        4: range(1000, 1300),
    }
    movies = [
        {"movie_id": movie_id, "summary": f"w{n}"}
        for movie_id in term_ranges
        for n in term_ranges[movie_id]
    ]
    movies += [
        {"movie_id": 10 + n, "summary": f"w{n % 3} w60 short"} for n in range(12)
    ]
    movies += [{"movie_id": None, "summary": "w1 w2"}, {"movie_id": 1, "summary": None}]
    input_dfs = make_dataframe(spread_out, movies), make_dataframe(
        spread_out, [], STOP_WORDS
    )
    result = find_similar_movies(*input_dfs)
    assert verify_similarities_and_get_sum_ratio(result, movies, []) >= 0.9
    assert result.where("movie_id <= 3 and similar_id <= 3").count() == 6


def test_neighbours_on_sample_tables(spark, sample_dir):
    tables = (read_stored_rows(sample_dir, table) for table in (MOVIES, STOP_WORDS))
    assert (
        verify_similarities_and_get_sum_ratio(
            summaries.similar_movies(spark, sample_dir), *tables
        )
        >= 0.9
    )


def test_empty_input_returns_no_neighbours(spark, empty_dir):
    assert_rows(summaries.similar_movies(spark, empty_dir), [])


def test_chunked_search_preserves_pairs_and_cleans_up_shuffle_files(spark, monkeypatch):
    input_dfs = make_dataframe(
        spark, make_edge_case_catalog()[700:1250]
    ), make_dataframe(spark, [], STOP_WORDS)
    expected_pairs = find_candidate_pairs(
        build_weighted_terms(*input_dfs), 0.5, 10
    ).collect()
    monkeypatch.setattr("reelstats.operators.terms._TEXT_PER_PART", 4000)
    monkeypatch.setattr("reelstats.operators.similarity._ENTRIES_PER_PASS", 1)
    monkeypatch.setattr("reelstats.operators.similarity._ENTRIES_PER_SLICE", 300)
    monkeypatch.setattr("reelstats.operators.similarity._ENTRIES_AT_ONCE", 50)
    existing_files = get_shuffle_file_sizes(spark)
    chunked_pairs = find_candidate_pairs(build_weighted_terms(*input_dfs), 0.5, 10)
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        < 2000
    )
    assert len(expected_pairs) > 1000
    assert_rows(chunked_pairs, expected_pairs)
