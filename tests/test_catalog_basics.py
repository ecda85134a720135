"""Test cleaning, profiling and the standard analyses on ten rows with hand-computed results."""

import pytest
from pyspark.sql.functions import col

from reelstats.operators import cleaning, genres, profiling, rankings, trends, words
from reelstats.sources.tables import MAIN_COLUMNS
from tests.support import assert_rows, make_dataframe

NAN = float("nan")
SAMPLE_MOVIES = [
    (1, "A", 1994, 9.5, 20000, "剧情/犯罪", "hope is good"),
    (2, "B", 1994, 9.5, 10001, "剧情", 'say "hi", ok\nhope'),
    (3, "C", 1989, 8.0, 10000, "剧情/爱情", "希望\N{IDEOGRAPHIC SPACE}hope"),
    (4, "D", 1990, 7.0, 5001, "剧情/", None),
    (5, "E", 1990, 6.0, 5000, "爱情/爱情", " Hope "),
    (6, "F", None, 5.0, 30000, None, "NA"),
    (7, "G", None, 4.0, None, "犯罪", None),
    (8, "H", None, 3.0, 100, "犯罪", "good"),
    (9, "I", 1994, None, 50000, "纪录片", None),
    (10, "J", 2001, NAN, 50000, "剧情", None),
]
EXPECTED_GENRE_STATS = [
    ("剧情", 4, 8.5),
    ("爱情", 3, 6.67),
    ("犯罪", 3, 5.5),
    ("", 1, 7.0),
]


@pytest.fixture
def raw(spark):
    columns = [*MAIN_COLUMNS, "summary"]
    return make_dataframe(
        spark, [dict(zip(columns, movie)) for movie in SAMPLE_MOVIES]
    ).select(*columns)


def test_imputes_lowest_modal_year_after_dropping_unrated_rows(raw):
    imputed_df = (
        cleaning.clean(raw).where("movie_id > 5").select("movie_id", "year", "genres")
    )
    assert_rows(imputed_df, [(6, 1990, "未知"), (7, 1990, "犯罪"), (8, 1990, "犯罪")])
    assert_rows(cleaning.audit_cleaning(raw), [(10, 8, 2, 1990, 3, 1)])


def test_cleaning_is_idempotent_and_preserves_extra_columns(raw):
    cleaned_df = cleaning.clean(raw.withColumn("box.office", col("movie_id") * 2))
    assert cleaned_df.columns == [*raw.columns, "box.office"]
    assert_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_skips_year_imputation_when_all_years_are_null(raw):
    null_year_df = raw.where("year IS NULL")
    assert_rows(cleaning.clean(null_year_df).select("year"), [(None,)] * 3)
    assert_rows(cleaning.audit_cleaning(null_year_df), [(3, 3, 0, None, 0, 1)])


def test_missing_value_profile_counts_null_and_nan(raw):
    counts = [
        row.missing_count for row in profiling.profile_missing_values(raw).collect()
    ]
    assert counts == [0, 0, 3, 2, 1, 1, 4]


def test_profiles_handle_special_column_names_and_no_applicable_columns(raw):
    renamed_df = raw.select(col("title").alias("a.b`c"))
    assert_rows(
        profiling.profile_missing_values(renamed_df), [("a.b`c", "string", 0, 10, 0.0)]
    )
    assert_rows(
        profiling.compute_column_modes(renamed_df), [("a.b`c", 10, None, "A", 1)]
    )
    assert_rows(profiling.numeric_summary(renamed_df), [])
    assert_rows(profiling.profile_text_columns(raw.select("year")), [])


def test_numeric_summary_uses_sample_standard_deviation(raw):
    summary_df = profiling.numeric_summary(cleaning.clean(raw).select("rating_score"))
    assert_rows(summary_df, [("rating_score", 8, 6.5, (41.5 / 7) ** 0.5, 3.0, 9.5)])


def test_genre_stats_variants_count_different_rows(raw):
    cleaned_df = cleaning.clean(raw)
    assert_rows(genres.genre_stats(cleaned_df), EXPECTED_GENRE_STATS, ordered=True)
    assert_rows(
        genres.genre_stats(cleaned_df, exclude=()),
        [*EXPECTED_GENRE_STATS, ("未知", 1, 5.0)],
    )
    assert_rows(
        genres.genre_stats(raw, exclude=()),
        [("剧情", 5, 8.5), *EXPECTED_GENRE_STATS[1:], ("纪录片", 1, None)],
    )
    rated_stats_df = genres.compute_rated_genre_stats(
        cleaning.label_unknown_genres(raw)
    )
    assert_rows(
        rated_stats_df.where("genre_list IN ('爱情', '纪录片')"),
        [("爱情", 3, 20 / 3), ("纪录片", 0, None)],
    )


def test_vote_thresholds_are_exclusive(raw):
    cleaned_df = cleaning.clean(raw)
    assert [row.title for row in rankings.top_rated(cleaned_df).collect()] == [
        "A",
        "B",
        "F",
    ]
    top_movies = [
        row.genre_single + row.title
        for row in rankings.top_per_genre(cleaned_df).collect()
    ]
    assert top_movies == ["D", "剧情A", "剧情B", "剧情C", "未知F", "爱情C", "犯罪A"]


def test_year_trend_includes_start_year_and_imputed_years(raw):
    trend_df = trends.year_trend(cleaning.clean(raw))
    assert_rows(trend_df, [(1990, 5, 5.0), (1994, 2, 9.5)], ordered=True)


def test_word_count_preserves_case_and_punctuation(raw):
    single_occurrence_words = ['"hi",', "Hope", "NA", "is", "ok", "say", "希望"]
    expected = [
        ("hope", 3),
        ("good", 2),
        *((word, 1) for word in single_occurrence_words),
    ]
    assert_rows(
        words.get_most_frequent_words(words.count_words(raw)), expected, ordered=True
    )


def test_word_count_casts_numeric_column_to_string(raw):
    assert_rows(
        words.get_most_frequent_words(words.count_words(raw, "year"), 1), [("1994", 3)]
    )
