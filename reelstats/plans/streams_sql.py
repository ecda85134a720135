"""DuckDB reference SQL for the final results of the streaming queries."""

from reelstats.plans import fragments_sql as parts
from reelstats.plans.deliveries_sql import DELIVERIES_CTE

VISIT_COUNT = f"SELECT count(*) AS visits FROM {parts.VISITS}"

HOURLY_VISITS = f"""
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS visits,
           count(DISTINCT request_id) AS unique_visits, count(DISTINCT client_id) AS client_count
    FROM {parts.VISITS} GROUP BY hour_start"""

VISIT_SESSIONS = f"""
    WITH gaps AS (
        SELECT client_id, requested_at,
               requested_at - lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at)
                   AS gap
        FROM {parts.VISITS} WHERE client_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY client_id ORDER BY requested_at) AS session_number
        FROM gaps)
    SELECT client_id, min(requested_at) AS first_visit, max(requested_at) AS last_visit,
           count(*) AS visits
    FROM numbered GROUP BY client_id, session_number"""

HUNDRED_TOP_WORDS = f"{parts.word_counts_sql('movies')} LIMIT 100"

GENRE_LEADERS = f"""
    WITH films AS (
        SELECT * FROM {parts.fill_missing_genres_sql(parts.UPDATES)}
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {parts.NEWEST_FIRST}) = 1)
    SELECT genre_single,
           row_number() OVER (
               PARTITION BY genre_single ORDER BY rating_score DESC, movie_id
           )::INTEGER AS rank_in_genre,
           movie_id, title, rating_score
    FROM {parts.explode_genres_sql("films", "genre_single")}
    WHERE NOT removed AND rating_score IS NOT NULL AND rating_count > 5000
    QUALIFY rank_in_genre <= 3"""

FEED_QUALITY = parts.union_all(
    *(
        f"""SELECT updated_at::DATE AS update_day, '{name}' AS column_name,
                   count(DISTINCT update_id) FILTER ({name} IS NULL) AS missing_count,
                   count(DISTINCT update_id) AS total_rows,
                   missing_count / total_rows AS missing_ratio
            FROM {parts.UPDATES} WHERE NOT removed GROUP BY update_day"""
        for name in ("title", "year", "rating_score", "rating_count", "genres")
    )
)

INGESTED_RECORDS = (
    f"{DELIVERIES_CTE} SELECT * FROM {parts.fill_missing_genres_sql('rated')}"
)

UNRATED_RECORDS = f"{DELIVERIES_CTE} SELECT * FROM typed WHERE rating_score IS NULL"
