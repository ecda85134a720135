"""Hand-computed test cases for tie-breaking, nulls, duplicates and constant columns."""

from datetime import date, datetime, timedelta
from math import log, nan

import pyarrow.parquet as pq
import pytest

from reelstats.plans import (
    changes,
    cleaning,
    deliveries,
    genres,
    profiles,
    rankings,
    summaries,
    visits,
)
from reelstats.sources.tables import (
    MOVIE_FILES,
    MOVIE_UPDATES,
    MOVIES,
    STOP_WORDS,
    WEB_REQUESTS,
)
from tests.support import make_arrow_table, assert_rows

MONDAY = datetime(2025, 1, 6)


def day(offset, **kwargs):
    return MONDAY + timedelta(days=offset, **kwargs)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on a table built from column names and row tuples."""

    def run_query(query, table, columns, rows, num_files=1):
        (tmp_path / f"{table.name}.parquet").mkdir()
        arrow_table = make_arrow_table(
            (dict(zip(columns.split(), row)) for row in rows), table
        )
        for file_index in range(num_files):
            pq.write_table(arrow_table, f"{table.path(tmp_path)}/{file_index}.parquet")
        pq.write_table(
            make_arrow_table([{"word": "The"}] * 2, STOP_WORDS),
            STOP_WORDS.path(tmp_path),
        )
        return query(spark, str(tmp_path))

    return run_query


def test_unparseable_numbers_exclude_null_markers_and_valid_values(run):
    records = ['1,,,199?,NA,"1,234"', "2,,,199?,,1994.0", "x,,, 1994 ,1e400,0.5"]
    csv_text = "\n".join([",".join(MOVIES.schema.names), *records])
    assert_rows(
        run(deliveries.unreadable_numbers, MOVIE_FILES, "csv_text", [(csv_text,)]),
        [
            ("movie_id", "x", 1),
            ("year", "199?", 2),
            ("rating_score", "1e400", 1),
            ("rating_count", "1,234", 1),
            ("rating_count", "0.5", 1),
        ],
    )


def test_first_delivery_is_selected_by_earliest_time_then_lowest_id(run):
    files = [(1, day(2), "a"), (3, day(1), "a"), (2, day(1), "a"), (4, day(0), "a\n")]
    df = run(
        deliveries.resent_deliveries,
        MOVIE_FILES,
        "file_id delivered_at csv_text",
        files,
    )
    assert_rows(df.select("file_id", "first_file_id"), [(1, 2), (3, 2)])


def test_route_health_deduplicates_requests_and_groups_unknown_paths(run):
    rows = [
        (1, "/", 500),
        (1, "/", 500),
        (2, "/", 499),
        (3, "/", None),
        (4, None, None),
    ]
    rows.append((5, "/API/COUNT", None))
    columns = "request_id url_path http_status requested_at"
    df = run(
        visits.route_health, WEB_REQUESTS, columns, [(*row, MONDAY) for row in rows]
    )
    assert_rows(df.drop("request_day"), [("/", 3, 1, 1, 0.5), ("other", 2, 0, 0, None)])


def test_visit_delay_thresholds_are_exclusive(run):
    arrivals = [
        day(0, minutes=1),
        day(0, hours=1),
        day(1, microseconds=1),
        day(1, microseconds=1),
    ]
    rows = [("/api/count", MONDAY, arrival) for arrival in arrivals] + [
        ("/", MONDAY, day(9))
    ]
    df = run(
        visits.visit_delays, WEB_REQUESTS, "url_path requested_at received_at", rows
    )
    assert_rows(df, [(MONDAY.date(), 4, 3, 2, 2, arrivals[-1])])


def test_retention_assigns_cohorts_by_first_visit_and_omits_inactive_weeks(run):
    events = [(1, 0), (1, 6), (1, 14), (2, 6), (3, 7), (None, 0)]
    rows = [("/api/count", client, day(offset)) for client, offset in events] + [
        ("/", 3, MONDAY)
    ]
    assert_rows(
        run(
            visits.visitor_retention,
            WEB_REQUESTS,
            "url_path client_id requested_at",
            rows,
        ),
        [
            (date(2025, 1, 6), 0, 2, 2, 1.0),
            (date(2025, 1, 6), 2, 2, 1, 0.5),
            (date(2025, 1, 13), 0, 1, 1, 1.0),
        ],
    )


@pytest.mark.parametrize("rows_per_file", [43, 51])
def test_constant_column_has_null_correlation(run, rows_per_file):
    movies = [(1950 + n, 7.1, 2 * n) for n in range(rows_per_file)] + [
        (None, 9.0, None)
    ]
    df = run(
        profiles.numeric_correlations,
        MOVIES,
        "year rating_score rating_count",
        movies,
        3,
    )
    stats_by_pair = {row[:2]: row[2:] for row in df.collect()}
    assert stats_by_pair["year", "rating_score"] == (3 * rows_per_file, None, None)
    assert stats_by_pair["year", "rating_count"] == pytest.approx(
        (3 * rows_per_file, 1, 1)
    )
    assert stats_by_pair["year", "runtime_minutes"] == (0, None, None)


@pytest.mark.parametrize("query", [cleaning.impute_mode, cleaning.impute_constant])
def test_individual_cleaning_steps_convert_nan_to_null(run, query):
    assert_rows(
        run(query, MOVIES, "rating_score", [(nan,)]).select("rating_score"), [(None,)]
    )


def test_duplicate_id_audit_treats_nan_as_null_and_null_as_distinct_value(run):
    movies = [
        (1, "a", nan),
        (1, "a", None),
        (2, "a", 5.0),
        (2, "A", None),
        (2, "a", 5.0),
        (3, "a"),
    ]
    df = run(
        profiles.repeated_id_audit,
        MOVIES,
        "movie_id title rating_score",
        movies + [()] * 2,
    )
    assert_rows(df, [(1, 2, 1, ""), (2, 3, 2, "title,rating_score")])


def test_movie_deduplication_orders_by_votes_then_score_then_title(run):
    columns = "movie_id title rating_score rating_count"
    expected = [(1, "b", 1.0, 0), (2, "b", 0.0, 5), (3, "Z", None, 5)]
    dropped = [
        (1, "a", 9.0, None),
        (2, "a", nan, 5),
        (3, "a", nan, 5),
        (3, None, None, 5),
        (),
    ]
    assert_rows(
        run(cleaning.one_row_per_film, MOVIES, columns, dropped + expected)[
            columns.split()
        ],
        expected,
    )


def test_impute_year_by_director_breaks_ties_by_earliest_year(run):
    with_year = [(1, 2001, "a"), (2, 1999, "a"), (3, 2010, ""), (3, 2010, "")]
    rated = [
        (*row, 5.0)
        for row in [*with_year, (4, None, "a"), (5, None, ""), (6, None, "a/b")]
    ]
    movies = [*rated, (7, 2001, "a", nan)]
    columns = "movie_id year directors rating_score"
    assert_rows(
        run(cleaning.impute_year_by_director, MOVIES, columns, movies).where(
            "movie_id > 3"
        ),
        [(4, 1999, "directors"), (5, 2010, "catalogue"), (6, 2010, "catalogue")],
    )


def test_cube_counts_exploded_rows_by_genre_and_source_rows_by_year(run):
    movies = [(2000, "a/a", 8.0, 10), (None, None, 7.01, None), (2000, "a", nan, 99)]
    assert_rows(
        run(
            genres.genre_year_cube,
            MOVIES,
            "year genres rating_score rating_count",
            movies,
        ),
        [
            ("genre_year", "a", 2000, 2, 20, 8.0),
            ("genre_year", "未知", 2000, 1, 0, 7.01),
            ("genre", "a", None, 2, 20, 8.0),
            ("genre", "未知", None, 1, 0, 7.01),
            ("year", None, 2000, 2, 10, 7.51),
            ("all", None, None, 2, 10, 7.51),
        ],
    )


def test_momentum_uses_calendar_years_including_pre_1990_data(run):
    movies = [(1989, "a", 2.0), (1989, "a", 4.0), (1990, "a/a", 6.0), (1990, None, 1.0)]
    movies += [(1992, "a", 8.0), (None, "a", 9.0)]
    assert_rows(
        run(genres.genre_year_momentum, MOVIES, "year genres rating_score", movies),
        [("a", 1990, 1, 0.5, -1, 4.0), ("a", 1992, 1, 1.0, 1, 7.0)],
    )


def test_weighted_ranking_breaks_ties_by_votes_then_id_nulls_last(run):
    movies = [
        (None, 8.0, 10_000),
        (2, 8.0, 10_000),
        (3, 7.0, 30_000),
        (4, 1.0, 0),
        (5, 1.0, None),
    ]
    df = run(
        rankings.weighted_top_rated,
        MOVIES,
        "movie_id rating_score rating_count",
        movies,
    )
    assert_rows(
        df.select("place", "movie_id", "weighted_score"),
        [(1, 3, 6.5), (2, 2, 6.5), (3, None, 6.5)],
    )


def test_best_per_genre_year_keeps_ties_without_duplicates(run):
    movies = [
        (1, 9.0, "a/b"),
        (1, 8.5, "a"),
        (2, 9.0, "a/a"),
        (3, 7.0, "a"),
        (None, 9.9, "a"),
    ]
    rows = [(*movie, 2000, 5001) for movie in movies] + [(4, 9.9, "a", 2000, 5000)]
    columns = "movie_id rating_score genres year rating_count"
    assert_rows(
        run(rankings.best_of_genre_year, MOVIES, columns, rows).drop("year"),
        [("a", 1, 9.0, 3, 7.0), ("a", 2, 9.0, 3, 7.0), ("b", 1, 9.0, 1, None)],
    )


def test_score_history_breaks_timestamp_ties_by_highest_update_id(run):
    states = [
        (0, False, 5.0),
        (0, False, nan),
        (1, False, None),
        (2, True, 6.0),
        (3, False, 6.0),
    ]
    updates = [(1, n, day(offset), *state) for n, (offset, *state) in enumerate(states)]
    columns = "movie_id update_id updated_at removed rating_score"
    assert_rows(
        run(changes.score_history, MOVIE_UPDATES, columns, updates, num_files=2).drop(
            "movie_id"
        ),
        [
            (day(0), day(2), False, None),
            (day(2), day(3), True, None),
            (day(3), None, False, 6.0),
        ],
    )


def test_vote_gain_skips_weeks_without_a_count(run):
    counts = [(1, 6, 10), (1, 7, None), (1, 14, 99), (1, 14, 15), (2, 7, 1), (2, 20, 6)]
    counts += [(3, 0, 9), (3, 14, 9)]
    updates = [
        (n, movie_id, day(offset), votes, False)
        for n, (movie_id, offset, votes) in enumerate(counts)
    ]
    columns = "update_id movie_id updated_at rating_count removed"
    assert_rows(
        run(changes.weekly_vote_gainers, MOVIE_UPDATES, columns, updates),
        [(day(14).date(), 1, 1, 15, 5), (day(14).date(), 2, 2, 6, 5)],
    )


def test_top_terms_per_genre_breaks_ties_by_code_point(run):
    movies = [("a/a/", "The É é z, Z the x"), ("a", None), (None, "x x x")]
    assert_rows(
        run(summaries.top_terms_per_genre, MOVIES, "genres summary", movies),
        [("a", 1, "z", 2), ("a", 2, "é", 2), ("a", 3, "x", 1)],
    )


def test_keywords_aggregate_by_movie_and_exclude_movies_without_terms(run):
    movies = [(1, "sea war"), (1, "sea"), (2, "war"), (3, "The"), (None, "sea")]
    assert_rows(
        run(summaries.summary_keywords, MOVIES, "movie_id summary", movies),
        [(1, 1, "sea", 2 * log(2)), (1, 2, "war", 0.0), (2, 1, "war", 0.0)],
    )


def test_term_ratings_require_twenty_rated_rows_and_count_terms_once_per_row(run):
    movies = [(8.0, "sea sea war war the")] * 19 + [(7.0, "Sea the"), (nan, "war")]
    df = run(summaries.term_ratings, MOVIES, "rating_score summary", movies)
    assert_rows(df, [("sea", 20, 7.95, 0.95)])


def test_top_terms_per_decade_breaks_lift_ties_by_highest_frequency(run):
    movies = [(1999, "a b c")] * 4 + [
        (1990, "a b"),
        (1990, "b"),
        (2000, None),
        (None, "a"),
    ]
    assert_rows(
        run(summaries.terms_by_decade, MOVIES, "year summary", movies),
        [(1990, 1, "b", 6, 7 / 6), (1990, 2, "a", 5, 7 / 6)],
    )
