"""DuckDB reference SQL for the cleaning queries."""

from reelstats.plans.fragments_sql import (
    MOVIES,
    RATED,
    year_mode_sql,
    impute_missing_sql,
    fill_missing_genres_sql,
)

DROP_MISSING = f"SELECT * FROM {RATED}"

IMPUTE_MODE = (
    f"SELECT * REPLACE (coalesce(year, {year_mode_sql(MOVIES)}) AS year) FROM {MOVIES}"
)

IMPUTE_CONSTANT = f"SELECT * FROM {fill_missing_genres_sql(MOVIES)}"

CLEAN_MOVIES = f"SELECT * FROM {impute_missing_sql()}"

CLEAN_AUDIT = f"""
    SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed, fill_year,
           CASE WHEN fill_year IS NULL THEN 0 ELSE undated END AS years_filled, genres_filled
    FROM (
        SELECT (SELECT count(*) FROM movies) AS rows_before, count(*) AS rows_after,
               {year_mode_sql()} AS fill_year, count(*) - count(year) AS undated,
               count(*) - count(genres) AS genres_filled
        FROM {RATED})"""

CLEANING_EFFECT_BY_YEAR = f"""
    SELECT year, raw_count, raw_count - stated AS dropped_count,
           coalesce(cleaned, 0) - stated AS filled_count, avg_stated, avg_cleaned
    FROM (
        SELECT year, count(*) AS raw_count, count(rating_score) AS stated,
               avg(rating_score) AS avg_stated
        FROM {MOVIES} WHERE year IS NOT NULL GROUP BY year)
    LEFT JOIN (
        SELECT year, count(*) AS cleaned, avg(rating_score) AS avg_cleaned
        FROM {impute_missing_sql()} GROUP BY year) USING (year)"""

IMPUTE_YEAR_BY_DIRECTOR = f"""
    WITH usual AS (
        SELECT directors, year AS usual_year FROM {RATED}
        WHERE year IS NOT NULL AND directors <> '' GROUP BY directors, year
        QUALIFY row_number() OVER (PARTITION BY directors ORDER BY count(*) DESC, year) = 1)
    SELECT movie_id, coalesce(film.year, usual_year, {year_mode_sql()}) AS year,
           CASE WHEN film.year IS NOT NULL THEN 'given'
                WHEN usual_year IS NOT NULL THEN 'directors'
                ELSE 'catalogue' END AS year_source
    FROM {RATED} AS film LEFT JOIN usual USING (directors)"""

RANGE_VIOLATIONS = f"""
    SELECT movie_id, 'score_range' AS rule_name, rating_score AS bad_value
    FROM {RATED} WHERE rating_score < 0 OR rating_score > 10
    UNION ALL
    SELECT movie_id, 'negative_votes', rating_count FROM movies WHERE rating_count < 0
    UNION ALL
    SELECT movie_id, 'year_range', year FROM movies WHERE year < 1888 OR year > 2100
    UNION ALL
    SELECT movie_id, 'score_without_votes', rating_score FROM {RATED} WHERE rating_count = 0"""

ONE_ROW_PER_FILM = f"""
    SELECT * FROM {MOVIES} WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id
        ORDER BY rating_count DESC, rating_score DESC, title, original_title, year, genres,
                 countries, directors, runtime_minutes, summary) = 1"""

SAME_FILM_GROUPS = """
    WITH RECURSIVE
    names AS (
        SELECT movie_id, min(movie_id) OVER (PARTITION BY year, kind, name) AS first_id
        FROM (
            SELECT movie_id, year, unnest([1, 2]) AS kind,
                   lower(trim(unnest([title, original_title]), ' ')) AS name
            FROM movies WHERE movie_id IS NOT NULL AND year IS NOT NULL)
        WHERE name <> ''),
    links(one, other) AS (
        SELECT movie_id, first_id FROM names UNION SELECT first_id, movie_id FROM names),
    reached(movie_id, origin) AS (
        SELECT movie_id, movie_id FROM movies WHERE movie_id IS NOT NULL
        UNION
        SELECT other, origin FROM reached JOIN links ON one = movie_id WHERE origin < other)
    SELECT movie_id, min(origin) AS group_id,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY movie_id"""
