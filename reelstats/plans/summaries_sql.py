"""DuckDB reference SQL for the plot summary queries."""

from reelstats.plans.fragments_sql import (
    IS_NOT_STOP_WORD,
    RATED,
    TERMS,
    explode_distinct_genres_sql,
    word_counts_sql,
)
from reelstats.plans.summaries import SAVED_SEARCHES

WORD_COUNT = word_counts_sql("movies")

TOP_WORDS = f"{WORD_COUNT} LIMIT 10"

HAN_PAIR_COUNT = r"""
    WITH numbered AS (SELECT row_number() OVER () AS row_id, summary FROM movies),
    runs AS (SELECT row_id, unnest(regexp_extract_all(summary, '\p{Han}+')) AS run FROM numbered)
    SELECT substr(run, start, 2) AS han_pair, count(*) AS pair_count,
           count(DISTINCT row_id) AS row_count
    FROM (SELECT *, unnest(range(1, length(run))) AS start FROM runs) GROUP BY han_pair"""

TOP_TERMS_PER_GENRE = f"""
    SELECT genre,
           row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, term)::INTEGER AS place,
           term, count(*) AS term_count
    FROM (SELECT genre, unnest({TERMS}) AS term FROM {explode_distinct_genres_sql("movies")})
    WHERE {IS_NOT_STOP_WORD} GROUP BY genre, term QUALIFY place <= 20"""

SUMMARY_KEYWORDS = f"""
    WITH counts AS (
        SELECT movie_id, term, count(*) AS occurrences
        FROM (SELECT movie_id, unnest({TERMS}) AS term FROM movies WHERE movie_id IS NOT NULL)
        WHERE {IS_NOT_STOP_WORD} GROUP BY movie_id, term),
    weights AS (
        SELECT *, occurrences * ln((SELECT count(DISTINCT movie_id) FROM counts)
                                   / count(*) OVER (PARTITION BY term)) AS weight
        FROM counts)
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, term)::INTEGER AS place,
           term, weight
    FROM weights QUALIFY place <= 5"""

TERM_RATINGS = f"""
    SELECT term, count(*) AS movie_count, avg(rating_score) AS avg_rating,
           avg((rating_score >= 8)::INTEGER) AS high_share
    FROM (SELECT rating_score, unnest(list_distinct({TERMS})) AS term FROM {RATED})
    WHERE {IS_NOT_STOP_WORD} GROUP BY term HAVING count(*) >= 20"""

TERMS_BY_DECADE = f"""
    WITH dated AS (
        SELECT (floor(year / 10) * 10)::INTEGER AS decade, summary
        FROM movies WHERE year IS NOT NULL),
    counts AS (
        SELECT decade, term, count(*) AS movie_count,
               sum(count(*)) OVER (PARTITION BY term) AS holders
        FROM (SELECT decade, unnest(list_distinct({TERMS})) AS term FROM dated)
        WHERE {IS_NOT_STOP_WORD} GROUP BY decade, term),
    lifts AS (
        SELECT *, movie_count * (SELECT count(*) FROM dated) / (size * holders) AS lift
        FROM counts JOIN (SELECT decade, count(*) AS size FROM dated GROUP BY decade) USING (decade)
        WHERE movie_count >= 5)
    SELECT decade,
           row_number() OVER (
               PARTITION BY decade ORDER BY lift DESC, movie_count DESC, term
           )::INTEGER AS place,
           term, movie_count, lift
    FROM lifts QUALIFY place <= 10"""


def _search_terms_sql(text_column: str) -> str:
    return rf"""unnest(
        regexp_extract_all(regexp_replace(lower({text_column}), '\p{{Han}}', ' ', 'g'), '[\pL\pM\pN]+')
        || flatten([[substr(run, start, 2) FOR start IN range(1, length(run))]
                    FOR run IN regexp_extract_all({text_column}, '\p{{Han}}+')]))"""


SEARCH_RESULTS = f"""
    WITH texts AS (SELECT DISTINCT movie_id, summary FROM movies WHERE movie_id IS NOT NULL),
    counts AS (
        SELECT movie_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS holders
        FROM (SELECT movie_id, {_search_terms_sql("summary")} AS term FROM texts)
        WHERE {IS_NOT_STOP_WORD} GROUP BY movie_id, term),
    films AS (
        SELECT movie_id, count(*) OVER () AS all_films,
               sum(occurrences) / avg(sum(occurrences)) OVER () AS relative_length
        FROM counts GROUP BY movie_id),
    wanted AS (
        SELECT DISTINCT search_text, {_search_terms_sql("search_text")} AS term
        FROM (SELECT unnest({list(SAVED_SEARCHES)}) AS search_text)),
    matches AS (
        SELECT search_text, movie_id, count(*)::INTEGER AS matched_terms,
               sum(ln(1 + (all_films - holders + 0.5) / (holders + 0.5))
                   * 2.2 * occurrences / (occurrences + 0.3 + 0.9 * relative_length)) AS relevance
        FROM wanted JOIN counts USING (term) JOIN films USING (movie_id) GROUP BY ALL)
    SELECT search_text,
           row_number() OVER (
               PARTITION BY search_text ORDER BY round(relevance, 11) DESC, movie_id
           )::INTEGER AS place,
           movie_id, matched_terms, relevance
    FROM matches QUALIFY place <= 10 ORDER BY search_text, place"""
