"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r"\t-\r\x1C- \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

WORDS = f"regexp_extract_all(summary, '[^{WHITESPACE_CHARS}]+')"
TERMS = r"regexp_extract_all(lower(summary), '[\pL\pM\pN]+')"
IS_NOT_STOP_WORD = "term NOT IN (SELECT lower(word) FROM stop_words)"

SCORE = "CASE WHEN NOT isnan(rating_score) THEN rating_score END"
MOVIES = f"(SELECT * REPLACE ({SCORE} AS rating_score) FROM movies)"
UPDATES = f"(SELECT * REPLACE ({SCORE} AS rating_score) FROM movie_updates)"
RATED = "(SELECT * FROM movies WHERE NOT isnan(rating_score))"
VISITS = "(SELECT * FROM web_requests WHERE url_path = '/api/count')"
NEWEST_FIRST = "updated_at DESC, update_id DESC"

_SCORE_SUM_MILLIONTHS = "sum(round(rating_score * 1000000)::HUGEINT)"
# Mean score rounded to two decimal places (half away from zero) using integer arithmetic.
EXACT_MEAN = f"""(sign({_SCORE_SUM_MILLIONTHS}) * ((abs({_SCORE_SUM_MILLIONTHS}) + 5000 * count(rating_score))
    // (10000 * count(rating_score))))::DOUBLE / 100"""


def distinct_items_sql(delimited_col: str) -> str:
    """Build SQL that splits a slash-delimited column into a list of distinct non-empty items."""
    return f"list_distinct([x FOR x IN string_split(coalesce({delimited_col}, ''), '/') IF x <> ''])"


def explode_distinct_genres_sql(relation: str = RATED) -> str:
    """Build SQL that explodes each row into one row per distinct non-empty genre."""
    return (
        f"(SELECT *, unnest({distinct_items_sql('genres')}) AS genre FROM {relation})"
    )


def explode_genres_sql(relation: str, alias: str) -> str:
    """Build SQL that explodes genres into column ``alias``, keeping duplicate and empty items."""
    return f"(SELECT *, unnest(string_split(genres, '/')) AS {alias} FROM {relation})"


def year_mode_sql(relation: str = RATED) -> str:
    """Build SQL for the most frequent year in ``relation``, choosing the earliest on ties."""
    return f"""(SELECT year FROM {relation} WHERE year IS NOT NULL
        GROUP BY year ORDER BY count(*) DESC, year LIMIT 1)"""


def fill_missing_genres_sql(relation: str) -> str:
    """Build SQL that fills null genres with the unknown label."""
    return f"(SELECT * REPLACE (coalesce(genres, '未知') AS genres) FROM {relation})"


def impute_missing_sql(rated_relation: str = RATED) -> str:
    """Build SQL that imputes missing years and genres in rated rows."""
    year_expr = f"coalesce(year, {year_mode_sql(rated_relation)})"
    return f"(SELECT * REPLACE ({year_expr} AS year) FROM {fill_missing_genres_sql(rated_relation)})"


def union_all(*queries: str) -> str:
    """Combine ``queries`` with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def genre_stats_sql(relation: str, condition: str = "genre_list <> '未知'") -> str:
    """Build SQL for the movie count and exact mean score per genre."""
    return f"""
        SELECT genre_list, count(*) AS movie_count, {EXACT_MEAN} AS avg_rating
        FROM {explode_genres_sql(relation, "genre_list")} WHERE {condition}
        GROUP BY genre_list ORDER BY movie_count DESC, genre_list"""


def year_trend_sql(cleaned_relation: str) -> str:
    """Build SQL for the movie count and exact mean score per year from 1990 onwards."""
    return f"""
        SELECT year, count(*) AS movie_count, {EXACT_MEAN} AS avg_rating
        FROM {cleaned_relation} WHERE year >= 1990 GROUP BY year ORDER BY year"""


def top_rated_sql(cleaned_relation: str) -> str:
    """Build SQL that ranks the ten highest-rated movies with more than 10,000 votes."""
    return f"""
        SELECT row_number() OVER (
                   ORDER BY rating_score DESC, movie_id, title, year, rating_count, genres
               )::INTEGER AS place,
               title, rating_score, year, rating_count, genres
        FROM {cleaned_relation} WHERE rating_count > 10000 QUALIFY place <= 10 ORDER BY place"""


def top_per_genre_sql(cleaned_relation: str) -> str:
    """Build SQL that ranks each genre's three highest-rated movies with more than 5,000 votes."""
    return f"""
        SELECT genre_single, title, rating_score, year,
               row_number() OVER (
                   PARTITION BY genre_single ORDER BY rating_score DESC, movie_id, title, year
               )::INTEGER AS rank_in_genre
        FROM {explode_genres_sql(cleaned_relation, "genre_single")} WHERE rating_count > 5000
        QUALIFY rank_in_genre <= 3 ORDER BY genre_single, rank_in_genre"""


def word_counts_sql(relation: str) -> str:
    """Build SQL for word counts, sorted by descending frequency."""
    return f"""
        SELECT word, count(*) AS word_count FROM (SELECT unnest({WORDS}) AS word FROM {relation})
        GROUP BY word ORDER BY word_count DESC, word"""
