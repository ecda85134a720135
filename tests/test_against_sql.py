"""Check that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

import pytest

from reelstats.plans import (
    changes,
    changes_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    genres,
    genres_sql,
    profiles,
    profiles_sql,
    rankings,
    rankings_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    visits,
    visits_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    deliveries.csv_load_typed: deliveries_sql.CSV_LOAD_TYPED,
    deliveries.csv_scan_inferred: deliveries_sql.CSV_SCAN_INFERRED,
    deliveries.csv_scan_strings: deliveries_sql.CSV_SCAN_STRINGS,
    deliveries.csv_roundtrip: deliveries_sql.CSV_ROUNDTRIP,
    deliveries.csv_validate_deliveries: deliveries_sql.CSV_VALIDATE_DELIVERIES,
    deliveries.unreadable_numbers: deliveries_sql.UNREADABLE_NUMBERS,
    deliveries.resent_deliveries: deliveries_sql.RESENT_DELIVERIES,
    deliveries.csv_to_decade_table: deliveries_sql.DECADE_TOTALS,
    deliveries.genre_stats_with_unknown: deliveries_sql.GENRE_STATS_WITH_UNKNOWN,
    deliveries.genre_stats_raw: deliveries_sql.GENRE_STATS_RAW,
    deliveries.clean_export_job: deliveries_sql.CLEANED_EXPORT,
    deliveries.analysis_job: deliveries_sql.STACKED_ANALYSES,
    deliveries.full_report_job: deliveries_sql.FULL_REPORT,
    deliveries.word_count_job: deliveries_sql.DELIVERED_TOP_WORDS,
    deliveries.delivery_drift_job: deliveries_sql.WEEKLY_DRIFT,
    profiles.preview: profiles_sql.PREVIEW,
    profiles.missing_profile: profiles_sql.MISSING_PROFILE,
    profiles.missing_patterns: profiles_sql.MISSING_PATTERNS,
    profiles.numeric_summary: profiles_sql.NUMERIC_SUMMARY,
    profiles.value_counts: profiles_sql.VALUE_COUNTS,
    profiles.column_modes: profiles_sql.COLUMN_MODES,
    profiles.text_profile: profiles_sql.TEXT_PROFILE,
    profiles.numeric_correlations: profiles_sql.NUMERIC_CORRELATIONS,
    profiles.repeated_id_audit: profiles_sql.REPEATED_ID_AUDIT,
    profiles.score_vote_histogram: profiles_sql.SCORE_VOTE_HISTOGRAM,
    cleaning.drop_missing: cleaning_sql.DROP_MISSING,
    cleaning.impute_mode: cleaning_sql.IMPUTE_MODE,
    cleaning.impute_constant: cleaning_sql.IMPUTE_CONSTANT,
    cleaning.clean_movies: cleaning_sql.CLEAN_MOVIES,
    cleaning.clean_audit: cleaning_sql.CLEAN_AUDIT,
    cleaning.cleaning_effect_by_year: cleaning_sql.CLEANING_EFFECT_BY_YEAR,
    cleaning.impute_year_by_director: cleaning_sql.IMPUTE_YEAR_BY_DIRECTOR,
    cleaning.range_violations: cleaning_sql.RANGE_VIOLATIONS,
    cleaning.one_row_per_film: cleaning_sql.ONE_ROW_PER_FILM,
    cleaning.same_film_groups: cleaning_sql.SAME_FILM_GROUPS,
    genres.explode_genres: genres_sql.EXPLODE_GENRES,
    genres.genre_stats: genres_sql.GENRE_STATS,
    genres.genre_stats_rated_count: genres_sql.GENRE_STATS_RATED_COUNT,
    genres.standard_genre_stats: genres_sql.STANDARD_GENRE_STATS,
    genres.genre_score_distribution: genres_sql.GENRE_SCORE_DISTRIBUTION,
    genres.genre_pairs: genres_sql.GENRE_PAIRS,
    genres.frequent_tag_sets: genres_sql.FREQUENT_TAG_SETS,
    genres.year_trend: genres_sql.YEAR_TREND,
    genres.genre_year_cube: genres_sql.GENRE_YEAR_CUBE,
    genres.genre_year_momentum: genres_sql.GENRE_YEAR_MOMENTUM,
    rankings.top_rated: rankings_sql.TOP_RATED,
    rankings.top_per_genre: rankings_sql.TOP_PER_GENRE,
    rankings.weighted_top_rated: rankings_sql.WEIGHTED_TOP_RATED,
    rankings.best_of_genre_year: rankings_sql.BEST_OF_GENRE_YEAR,
    rankings.genre_standing: rankings_sql.GENRE_STANDING,
    rankings.catalog_ranking: rankings_sql.CATALOG_RANKING,
    rankings.director_stats: rankings_sql.DIRECTOR_STATS,
    summaries.word_count: summaries_sql.WORD_COUNT,
    summaries.top_words: summaries_sql.TOP_WORDS,
    summaries.han_pair_count: summaries_sql.HAN_PAIR_COUNT,
    summaries.top_terms_per_genre: summaries_sql.TOP_TERMS_PER_GENRE,
    summaries.summary_keywords: summaries_sql.SUMMARY_KEYWORDS,
    summaries.term_ratings: summaries_sql.TERM_RATINGS,
    summaries.terms_by_decade: summaries_sql.TERMS_BY_DECADE,
    summaries.summary_search_job: summaries_sql.SEARCH_RESULTS,
    changes.catalog_upsert: changes_sql.CATALOG_UPSERT,
    changes.genre_stats_refresh: changes_sql.GENRE_STATS_REFRESH,
    changes.score_history: changes_sql.SCORE_HISTORY,
    changes.weekly_vote_gainers: changes_sql.WEEKLY_VOTE_GAINERS,
    visits.visit_numbers: visits_sql.VISIT_NUMBERS,
    visits.route_health: visits_sql.ROUTE_HEALTH,
    visits.visit_delays: visits_sql.VISIT_DELAYS,
    visits.visitor_retention: visits_sql.VISITOR_RETENTION,
    streams.visit_count_stream: streams_sql.VISIT_COUNT,
    streams.hourly_visits_stream: streams_sql.HOURLY_VISITS,
    streams.visit_sessions_stream: streams_sql.VISIT_SESSIONS,
    streams.genre_stats_stream: genres_sql.GENRE_STATS,
    streams.year_trend_stream: genres_sql.YEAR_TREND,
    streams.word_count_stream: streams_sql.HUNDRED_TOP_WORDS,
    streams.top_per_genre_stream: streams_sql.GENRE_LEADERS,
    streams.missing_profile_stream: streams_sql.FEED_QUALITY,
    streams.csv_ingest_stream: streams_sql.INGESTED_RECORDS,
}

ORDERED_QUERIES = {
    deliveries.genre_stats_raw,
    deliveries.genre_stats_with_unknown,
    deliveries.word_count_job,
    genres.genre_stats,
    genres.genre_stats_rated_count,
    genres.year_trend,
    profiles.preview,
    profiles.value_counts,
    rankings.top_per_genre,
    rankings.top_rated,
    rankings.weighted_top_rated,
    streams.word_count_stream,
    summaries.top_words,
    summaries.word_count,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df, SQL_BY_QUERY[query], data_dir, ordered=query in ORDERED_QUERIES
    )


@parametrize_queries
def test_on_sample_tables(spark, query, sample_dir):
    check(spark, query, sample_dir)


@parametrize_queries
def test_on_edge_case_tables_without_broadcast_or_coalescing(
    spread_out, query, awkward_dir
):
    check(spread_out, query, awkward_dir)


@parametrize_queries
def test_on_empty_tables(spark, query, empty_dir):
    check(spark, query, empty_dir)
