"""DuckDB reference SQL for the ranking queries."""

from reelstats.plans.fragments_sql import (
    RATED,
    explode_distinct_genres_sql,
    distinct_items_sql,
    impute_missing_sql,
    top_per_genre_sql,
    top_rated_sql,
)

TOP_RATED = f"SELECT * EXCLUDE (place) FROM ({top_rated_sql(impute_missing_sql())}) ORDER BY place"

TOP_PER_GENRE = top_per_genre_sql(impute_missing_sql())

WEIGHTED_TOP_RATED = f"""
    SELECT row_number() OVER (
               ORDER BY weighted_score DESC, rating_count DESC, movie_id, title
           )::INTEGER AS place, *
    FROM (
        SELECT movie_id, title, rating_score, rating_count,
               (rating_count * rating_score + 10000 * (SELECT avg(rating_score) FROM {RATED}))
                   / (rating_count + 10000) AS weighted_score
        FROM {RATED} WHERE rating_count > 0)
    QUALIFY place <= 100 ORDER BY place"""

BEST_OF_GENRE_YEAR = f"""
    WITH films AS (
        SELECT genre, year, movie_id, max(rating_score) AS rating_score FROM {explode_distinct_genres_sql()}
        WHERE rating_count > 5000 AND year IS NOT NULL AND movie_id IS NOT NULL
        GROUP BY genre, year, movie_id),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY genre, year ORDER BY rating_score DESC) AS place
        FROM films)
    SELECT genre, year, movie_id, rating_score, count(*) OVER field AS contenders,
           max(rating_score) FILTER (place > 1) OVER field AS runner_up_score
    FROM ranked WINDOW field AS (PARTITION BY genre, year) QUALIFY place = 1"""

GENRE_STANDING = f"""
    SELECT genre, movie_id, rating_score,
           rank() OVER (PARTITION BY genre ORDER BY rating_score DESC) AS score_rank,
           (rank() OVER (PARTITION BY genre ORDER BY rating_score) - 1)
               / count(*) OVER (PARTITION BY genre) AS better_than,
           avg(rating_score) OVER (PARTITION BY genre) AS genre_mean
    FROM {explode_distinct_genres_sql()}"""

CATALOG_RANKING = f"""
    SELECT row_number() OVER (ORDER BY rating_score DESC, rating_count DESC, movie_id) AS place,
           movie_id, rating_score, rating_count,
           rank() OVER (ORDER BY rating_score DESC) AS score_rank
    FROM {RATED}"""

DIRECTOR_STATS = f"""
    SELECT director, count(*) AS row_count, count(DISTINCT movie_id) AS film_count,
           avg(rating_score) AS avg_rating, coalesce(sum(rating_count), 0)::BIGINT AS vote_sum,
           min(year) AS first_year, max(year) AS last_year,
           first(movie_id ORDER BY rating_score DESC, movie_id) FILTER (movie_id IS NOT NULL)
               AS best_movie_id
    FROM (SELECT *, unnest({distinct_items_sql("directors")}) AS director FROM {RATED})
    GROUP BY director"""
