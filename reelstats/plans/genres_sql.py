"""DuckDB reference SQL for the genre and trend queries."""

from reelstats.plans.fragments_sql import (
    EXACT_MEAN,
    MOVIES,
    RATED,
    explode_distinct_genres_sql,
    explode_genres_sql,
    distinct_items_sql,
    impute_missing_sql,
    genre_stats_sql,
    fill_missing_genres_sql,
    year_trend_sql,
)

EXPLODE_GENRES = (
    f"SELECT movie_id, genre FROM {explode_genres_sql(impute_missing_sql(), 'genre')}"
)

GENRE_STATS = genre_stats_sql(impute_missing_sql())

GENRE_STATS_RATED_COUNT = f"""
    SELECT genre_list, count(rating_score) AS movie_count, avg(rating_score) AS avg_rating
    FROM {explode_genres_sql(fill_missing_genres_sql(MOVIES), "genre_list")}
    GROUP BY genre_list ORDER BY movie_count DESC, genre_list"""

STANDARD_GENRE_STATS = rf"""
    WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM {fill_missing_genres_sql(RATED)}),
    spelt AS (
        SELECT row_id, rating_score,
               lower(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                   AS spelling
        FROM {explode_genres_sql("numbered", "piece")})
    SELECT genre, genre IN (SELECT genre FROM genre_spellings) AS listed,
           count(*) AS movie_count, {EXACT_MEAN} AS avg_rating
    FROM (
        SELECT DISTINCT row_id, rating_score, coalesce(genre, spelling) AS genre
        FROM spelt LEFT JOIN genre_spellings USING (spelling) WHERE spelling <> '')
    GROUP BY genre"""

_PERCENTILES = ", ".join(
    f"min(rating_score) FILTER (100 * at_most >= {percentile} * size) AS p{percentile}"
    for percentile in (10, 25, 50, 75, 90)
)
GENRE_SCORE_DISTRIBUTION = f"""
    SELECT genre, count(*) AS movie_count, {_PERCENTILES},
           sum(rating_score * rating_count) FILTER (rating_count > 0)
               / sum(rating_count) FILTER (rating_count > 0) AS vote_weighted_rating
    FROM (
        SELECT *, count(*) OVER (PARTITION BY genre ORDER BY rating_score) AS at_most,
               count(*) OVER (PARTITION BY genre) AS size
        FROM {explode_distinct_genres_sql()})
    GROUP BY genre"""

GENRE_PAIRS = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {RATED}),
    entries AS (
        SELECT row_id, genre, rating_score, count(*) OVER (PARTITION BY genre) AS size
        FROM {explode_distinct_genres_sql("numbered")})
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
           avg(a.rating_score) AS avg_rating,
           count(*) * (SELECT count(DISTINCT row_id) FROM entries) / (a.size * b.size) AS lift
    FROM entries AS a JOIN entries AS b ON a.row_id = b.row_id AND a.genre < b.genre
    GROUP BY a.genre, b.genre, a.size, b.size"""

FREQUENT_TAG_SETS = f"""
    WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {RATED}),
    tagged AS (
        SELECT row_id, rating_score,
               unnest(['genre:' || piece FOR piece IN {distinct_items_sql("genres")}]
                      || ['country:' || piece FOR piece IN {distinct_items_sql("countries")}]) AS tag
        FROM numbered),
    subsets AS (
        SELECT row_id, rating_score, tag AS tags, tag AS last_tag, 1 AS tag_count FROM tagged
        UNION ALL
        SELECT row_id, subsets.rating_score, tags || '/' || tag, tag, tag_count + 1
        FROM subsets JOIN tagged USING (row_id) WHERE tag > last_tag)
    SELECT tags, tag_count, count(*) AS movie_count, avg(rating_score) AS avg_rating
    FROM subsets GROUP BY tags, tag_count
    HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT count(*) FROM numbered)"""

YEAR_TREND = year_trend_sql(impute_missing_sql())

GENRE_YEAR_CUBE = f"""
    WITH recent AS (SELECT * FROM {impute_missing_sql()} WHERE year >= 1990),
    entries AS {explode_genres_sql("recent", "genre")}
    SELECT level_name, genre, year, count(*) AS movie_count,
           coalesce(sum(rating_count), 0)::BIGINT AS vote_sum, {EXACT_MEAN} AS avg_rating
    FROM (
        SELECT 'genre_year' AS level_name, genre, year, rating_score, rating_count FROM entries
        UNION ALL SELECT 'genre', genre, NULL, rating_score, rating_count FROM entries
        UNION ALL SELECT 'year', NULL, year, rating_score, rating_count FROM recent
        UNION ALL SELECT 'all', NULL, NULL, rating_score, rating_count FROM recent)
    GROUP BY level_name, genre, year"""

GENRE_YEAR_MOMENTUM = f"""
    WITH cells AS (
        SELECT genre, year, count(*) AS films, sum(rating_score) AS points
        FROM {explode_distinct_genres_sql()} GROUP BY genre, year),
    years AS (SELECT year, count(*) AS films FROM {RATED} GROUP BY year)
    SELECT now.genre, now.year, now.films AS movie_count, now.films / years.films AS year_share,
           now.films - coalesce(max(past.films) FILTER (past.year = now.year - 1), 0)
               AS count_change,
           sum(past.points) / sum(past.films) AS avg_rating_3y
    FROM cells AS now
    JOIN years ON years.year = now.year
    JOIN cells AS past ON past.genre = now.genre AND past.year BETWEEN now.year - 2 AND now.year
    WHERE now.year >= 1990 GROUP BY now.genre, now.year, now.films, years.films"""
