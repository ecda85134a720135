"""DuckDB reference SQL for the profiling queries."""

from itertools import combinations

from reelstats.plans.fragments_sql import (
    WHITESPACE_CHARS,
    MOVIES,
    RATED,
    impute_missing_sql,
    union_all,
)
from reelstats.sources import tables

_TYPES = {field.name: field.dataType.simpleString() for field in tables.MOVIES.schema}
_TEXT_COLUMNS = [name for name, data_type in _TYPES.items() if data_type == "string"]
_NUMERIC_COLUMNS = [name for name in _TYPES if name not in _TEXT_COLUMNS]
_NON_KEY_COLUMNS = list(_TYPES)[1:]


def missing_profile_sql(relation: str) -> str:
    """Build SQL that counts the missing values in each column of ``relation``."""
    return union_all(*(f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type,
                       count(*) - count({name}) AS missing_count, count(*) AS total_rows,
                       avg(({name} IS NULL)::INTEGER) AS missing_ratio
                FROM {relation}""" for name, data_type in _TYPES.items()))


def numeric_summary_sql(relation: str) -> str:
    """Build SQL that computes summary statistics for each numeric column of ``relation``."""
    return union_all(
        *(
            f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
                       stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
                FROM (SELECT {name}::DOUBLE AS x FROM {relation})"""
            for name in _NUMERIC_COLUMNS
        )
    )


PREVIEW = f"""
    SELECT movie_id, title, year, rating_score, rating_count, genres
    FROM {MOVIES} ORDER BY ALL LIMIT 5"""

MISSING_PROFILE = missing_profile_sql(MOVIES)

_MISSING_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _TYPES
)
MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {_MISSING_NAMES}) AS missing_columns, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM movies) AS row_share
    FROM {MOVIES} GROUP BY missing_columns"""

NUMERIC_SUMMARY = numeric_summary_sql(impute_missing_sql())

VALUE_COUNTS = f"""
    SELECT year, count(*) AS row_count FROM {RATED} GROUP BY year ORDER BY row_count DESC, year"""

COLUMN_MODES = union_all(
    *(
        f"""SELECT '{name}' AS column_name, count(*) AS distinct_count,
                   first({"NULL" if name in _TEXT_COLUMNS else "x"} ORDER BY n DESC, x)::DOUBLE
                       AS mode_number,
                   first({"x" if name in _TEXT_COLUMNS else "NULL"} ORDER BY n DESC, x)::VARCHAR
                       AS mode_text,
                   coalesce(max(n), 0) AS mode_count
            FROM (SELECT {name} AS x, count(*) AS n FROM {MOVIES} WHERE x IS NOT NULL GROUP BY x)"""
        for name in _NON_KEY_COLUMNS
    )
)

TEXT_PROFILE = union_all(*(rf"""SELECT '{name}' AS column_name, count(x) AS value_count,
                    count(*) FILTER (x = '') AS empty_count,
                    count(*) FILTER (regexp_full_match(x, '[{WHITESPACE_CHARS}]+')) AS blank_count,
                    count(*) FILTER (regexp_matches(x, '^[{WHITESPACE_CHARS}]|[{WHITESPACE_CHARS}]$')
                                     AND regexp_matches(x, '[^{WHITESPACE_CHARS}]')) AS padded_count,
                    count(*) FILTER (regexp_matches(x, '[\r\n]')) AS multiline_count,
                    max(length(x))::INTEGER AS max_chars, avg(length(x)) AS avg_chars
             FROM (SELECT {name} AS x FROM movies)""" for name in _TEXT_COLUMNS))

NUMERIC_CORRELATIONS = union_all(
    *(
        f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS pair_count,
                   nullif(corr(a, b), 'NaN') AS pearson,
                   nullif(corr(pos_a, pos_b), 'NaN') AS spearman
            FROM (
                SELECT a, b,
                       rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS pos_a,
                       rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS pos_b
                FROM (SELECT {column_a} AS a, {column_b} AS b FROM {MOVIES})
                WHERE a IS NOT NULL AND b IS NOT NULL)"""
        for column_a, column_b in combinations(_NUMERIC_COLUMNS[1:], 2)
    )
)

_DIFFERING_NAMES = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _NON_KEY_COLUMNS
)
REPEATED_ID_AUDIT = f"""
    SELECT movie_id, count(*) AS row_count, count(DISTINCT film) AS version_count,
           concat_ws(',', {_DIFFERING_NAMES}) AS differing_columns
    FROM {MOVIES} AS film WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1"""

SCORE_VOTE_HISTOGRAM = f"""
    SELECT CASE WHEN rating_count > 10000 THEN '10001+'
                WHEN rating_count > 5000 THEN '5001-10000'
                WHEN rating_count > 1000 THEN '1001-5000'
                WHEN rating_count > 100 THEN '101-1000'
                WHEN rating_count > 0 THEN '1-100'
                ELSE 'none' END AS vote_band,
           CASE WHEN rating_score IS NOT NULL
                THEN least(greatest(floor(rating_score), 0), 9)::INTEGER END AS score_band,
           count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY vote_band) AS band_share
    FROM {MOVIES} GROUP BY vote_band, score_band"""
