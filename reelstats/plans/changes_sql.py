"""DuckDB reference SQL for the change-feed queries."""

from reelstats.plans.fragments_sql import (
    EXACT_MEAN,
    MOVIES,
    NEWEST_FIRST,
    UPDATES,
    explode_genres_sql,
)

CATALOG_UPSERT = f"""
    WITH deciding AS (
        SELECT * FROM {UPDATES}
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {NEWEST_FIRST}) = 1)
    SELECT * FROM {MOVIES} ANTI JOIN deciding USING (movie_id)
    UNION ALL
    SELECT movie_id, deciding.title, original_title, deciding.year, deciding.rating_score,
           deciding.rating_count, deciding.genres, countries, directors, runtime_minutes, summary
    FROM deciding LEFT JOIN movies USING (movie_id) WHERE NOT removed"""

GENRE_STATS_REFRESH = f"""
    WITH weeks AS (
        SELECT DISTINCT date_trunc('week', received_at)::DATE AS week_start FROM movie_updates),
    deciding AS (
        SELECT * FROM weeks JOIN {UPDATES} ON received_at < week_start + INTERVAL 7 DAY
        QUALIFY row_number() OVER (PARTITION BY week_start, movie_id ORDER BY {NEWEST_FIRST}) = 1),
    catalogs AS (
        SELECT week_start, genres, rating_score
        FROM (SELECT *, unnest((SELECT list(week_start) FROM weeks)) AS week_start FROM {MOVIES})
        ANTI JOIN deciding USING (week_start, movie_id)
        UNION ALL
        SELECT week_start, deciding.genres, deciding.rating_score
        FROM deciding LEFT JOIN movies USING (movie_id) WHERE NOT removed)
    SELECT week_start, genre_list, count(*) AS movie_count, {EXACT_MEAN} AS avg_rating
    FROM {explode_genres_sql("catalogs", "genre_list")}
    WHERE rating_score IS NOT NULL AND genre_list <> '未知' GROUP BY week_start, genre_list"""

SCORE_HISTORY = f"""
    WITH moments AS (
        SELECT movie_id, updated_at, removed,
               CASE WHEN NOT removed THEN rating_score END AS rating_score
        FROM {UPDATES}
        QUALIFY row_number() OVER (PARTITION BY movie_id, updated_at ORDER BY update_id DESC) = 1),
    starts AS (
        SELECT * FROM moments WINDOW film AS (PARTITION BY movie_id ORDER BY updated_at)
        QUALIFY removed IS DISTINCT FROM lag(removed) OVER film
             OR rating_score IS DISTINCT FROM lag(rating_score) OVER film)
    SELECT movie_id, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY movie_id ORDER BY updated_at) AS valid_to,
           removed, rating_score
    FROM starts"""

WEEKLY_VOTE_GAINERS = f"""
    WITH closing AS (
        SELECT date_trunc('week', updated_at)::DATE AS week_start, movie_id,
               first(rating_count ORDER BY {NEWEST_FIRST}) AS rating_count
        FROM movie_updates WHERE NOT removed AND rating_count IS NOT NULL
        GROUP BY week_start, movie_id),
    gains AS (
        SELECT *, rating_count - lag(rating_count) OVER (PARTITION BY movie_id ORDER BY week_start)
                      AS vote_gain
        FROM closing)
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY vote_gain DESC, movie_id)::INTEGER
               AS place,
           movie_id, rating_count, vote_gain
    FROM gains WHERE vote_gain > 0 QUALIFY place <= 10"""
