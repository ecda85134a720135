"""DuckDB reference SQL for the CSV delivery queries."""

from reelstats.operators.drift import COMPARED_COLUMNS, LIST_COLUMNS
from reelstats.plans import fragments_sql as parts
from reelstats.plans.profiles_sql import missing_profile_sql, numeric_summary_sql
from reelstats.sources.csv_files import MISSING_MARKERS
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES

_TYPES = {field.name: field.dataType.simpleString() for field in MOVIES.schema}
_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

_FIELDS = """[
    nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    FOR x IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]"""


def _alias_fields(names: list[str]) -> str:
    return ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(names, start=1)
    )


def _cast_field_sql(name: str, keep_markers: bool = False) -> str:
    if _TYPES[name] == "string":
        return (
            name
            if keep_markers
            else f"CASE WHEN {name} NOT IN ({_MARKERS}) THEN {name} END"
        )
    fraction_digit = "[0-9]" if _TYPES[name] == "double" else "0"
    pattern = rf" *[+-]?([0-9]+(\.{fraction_digit}*)?|\.{fraction_digit}+) *"
    return f"""CASE WHEN regexp_full_match({name}, '{pattern}')
                    THEN try_cast(trim({name}) AS {_TYPES[name]}) END"""


# One CTE per processing stage, from raw CSV text to the cleaned catalogue.
DELIVERIES_CTE = rf"""
    WITH files AS (
        SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:] AS records
        FROM movie_files),
    texts AS MATERIALIZED (
        SELECT file_id, record, {_FIELDS} AS fields, {_alias_fields(list(_TYPES))}
        FROM (SELECT file_id, unnest(records) AS record FROM files)),
    typed AS (
        SELECT file_id, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in _TYPES)} FROM texts),
    rated AS (SELECT * FROM typed WHERE rating_score IS NOT NULL),
    cleaned AS {parts.impute_missing_sql("rated")}"""

CSV_LOAD_TYPED = f"{DELIVERIES_CTE} SELECT * EXCLUDE (file_id) FROM typed"

CSV_SCAN_INFERRED = DELIVERIES_CTE + parts.union_all(
    *(
        rf"""SELECT '{name}' AS column_name, {index} AS column_index,
                    CASE WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')
                                       AND try_cast(x AS BIGINT) IS NOT NULL) THEN 'integer'
                         WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN'))
                         THEN 'double' ELSE 'string' END AS inferred_type,
                    count(*) AS value_count
             FROM (SELECT {name} AS x FROM texts) WHERE x IS NOT NULL"""
        for index, name in enumerate(_TYPES, start=1)
    )
)

CSV_SCAN_STRINGS = f"""
    SELECT {_alias_fields(list(MAIN_COLUMNS))}
    FROM (
        SELECT {_FIELDS} AS fields FROM (SELECT line_text AS record FROM movie_lines)
        WHERE trim(record, ' ') <> '' AND record <> '{",".join(MAIN_COLUMNS)}')"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, data_type in _TYPES.items()
    if data_type == "string"
)
CSV_ROUNDTRIP = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {parts.MOVIES}"

_HAS_BAD_NUMBER = " OR ".join(
    f"({name} NOT IN ({_MARKERS}) AND {_cast_field_sql(name)} IS NULL)"
    for name in _TYPES
)
CSV_VALIDATE_DELIVERIES = rf"""{DELIVERIES_CTE}
    SELECT file_id, count(record) AS record_count,
           count(*) FILTER (regexp_matches(record, '[\r\n]')) AS multiline_count,
           count(*) FILTER (verdict = 1) AS wrong_width,
           count(*) FILTER (verdict = 2) AS bad_number,
           count(*) FILTER (verdict = 3) AS no_id,
           count(*) FILTER (verdict = 4) AS accepted
    FROM movie_files LEFT JOIN (
        SELECT file_id, record,
               CASE WHEN len(fields) <> 11 THEN 1 WHEN {_HAS_BAD_NUMBER} THEN 2
                    WHEN {_cast_field_sql("movie_id")} IS NULL THEN 3 ELSE 4 END AS verdict
        FROM texts) USING (file_id)
    GROUP BY file_id"""

UNREADABLE_NUMBERS = DELIVERIES_CTE + parts.union_all(
    *(
        f"""SELECT '{name}' AS column_name, {name} AS field_text, count(*) AS record_count
            FROM texts WHERE {name} NOT IN ({_MARKERS}) AND {_cast_field_sql(name)} IS NULL GROUP BY ALL"""
        for name, data_type in _TYPES.items()
        if data_type != "string"
    )
)

RESENT_DELIVERIES = """
    SELECT file_id, file_name, delivered_at,
           first_value(file_id) OVER (PARTITION BY csv_text ORDER BY delivered_at, file_id)
               AS first_file_id
    FROM movie_files QUALIFY file_id <> first_file_id"""

DECADE_TOTALS = f"""{DELIVERIES_CTE}
    SELECT (floor(year / 10) * 10)::INTEGER AS decade, count(*) AS row_count,
           count(DISTINCT movie_id) AS film_count, count(rating_score) AS rated_count,
           coalesce(sum(rating_count), 0)::BIGINT AS vote_sum,
           coalesce(sum(length(summary)), 0)::BIGINT AS summary_chars
    FROM typed GROUP BY decade"""

GENRE_STATS_WITH_UNKNOWN = DELIVERIES_CTE + parts.genre_stats_sql("cleaned", "true")

GENRE_STATS_RAW = DELIVERIES_CTE + parts.genre_stats_sql(
    f"(SELECT genres, {_cast_field_sql('rating_score')} AS rating_score FROM texts)",
    "true",
)

CLEANED_EXPORT = f"{DELIVERIES_CTE} SELECT * EXCLUDE (file_id) FROM cleaned"

STACKED_ANALYSES = f"""{DELIVERIES_CTE}
    SELECT result_name, genre, place::INTEGER AS place, title, year, rating_score, rating_count,
           genres, movie_count, avg_rating
    FROM (
        SELECT 'genre_stats' AS result_name, genre_list AS genre,
               row_number() OVER (ORDER BY movie_count DESC, genre_list) AS place, *
        FROM ({parts.genre_stats_sql("cleaned")})
        UNION ALL BY NAME
        SELECT 'top_rated' AS result_name, * FROM ({parts.top_rated_sql("cleaned")})
        UNION ALL BY NAME
        SELECT 'year_trend' AS result_name, row_number() OVER (ORDER BY year) AS place, *
        FROM ({parts.year_trend_sql("cleaned")})
        UNION ALL BY NAME
        SELECT 'top_per_genre' AS result_name, genre_single AS genre, rank_in_genre AS place, *
        FROM ({parts.top_per_genre_sql("cleaned")}))"""

FULL_REPORT = f"""{DELIVERIES_CTE},
    raw AS (SELECT {", ".join(f"{_cast_field_sql(name, True)} AS {name}" for name in _TYPES)} FROM texts),
    kept AS {parts.impute_missing_sql("(SELECT * FROM raw WHERE rating_score IS NOT NULL)")}
    SELECT 'missing' AS section, column_name AS item, 0 AS place, missing_count AS tally,
           missing_ratio AS figure
    FROM ({missing_profile_sql("raw")})
    UNION ALL SELECT 'cleaning', 'before', 0, count(*), NULL FROM raw
    UNION ALL SELECT 'cleaning', 'after', 0, count(*), NULL FROM kept
    UNION ALL SELECT 'cleaning', 'removed', 0, count(*) - count(rating_score), NULL FROM raw
    UNION ALL SELECT unnest(['mean', 'stddev', 'min', 'max']), column_name, 0, value_count,
                     unnest([mean, stddev, min, max])
              FROM ({numeric_summary_sql("kept")})
    UNION ALL SELECT 'genre_stats', genre_list, 0, movie_count, avg_rating
              FROM ({parts.genre_stats_sql("kept")})
    UNION ALL SELECT 'year_trend', year::VARCHAR, 0, movie_count, avg_rating
              FROM ({parts.year_trend_sql("kept")})
    UNION ALL SELECT 'top_rated', title, place, rating_count, rating_score
              FROM ({parts.top_rated_sql("kept")})
    UNION ALL SELECT 'top_per_genre', genre_single, rank_in_genre, NULL, rating_score
              FROM ({parts.top_per_genre_sql("kept")})"""

DELIVERED_TOP_WORDS = f"{DELIVERIES_CTE} {parts.word_counts_sql('texts')} LIMIT 10"


def _column_drift_sql(name: str) -> str:
    is_list = name in LIST_COLUMNS
    value_expr = f"unnest({parts.distinct_items_sql(name)})" if is_list else name
    window_spec = (
        "PARTITION BY week_start, x"
        if is_list
        else "PARTITION BY week_start ORDER BY x"
    )
    delivery_share, catalog_share = (
        f"sum({count_expr}) OVER ({window_spec}) / nullif(sum({count_expr}) OVER (PARTITION BY week_start), 0)"
        for count_expr in ("count(*) FILTER (is_new)", "count(*) FILTER (NOT is_new)")
    )
    return f"""
        SELECT week_start, '{name}' AS column_name, count(*) AS record_count,
               avg(({name} IS NULL)::INTEGER) AS missing_ratio,
               (SELECT avg(({name} IS NULL)::INTEGER) FROM {parts.MOVIES}) AS catalog_missing_ratio,
               any_value(distance) AS distance
        FROM weekly LEFT JOIN (
            SELECT week_start, {"sum(gap) / 2" if is_list else "max(gap)"} AS distance
            FROM (
                SELECT week_start, abs({delivery_share} - {catalog_share}) AS gap
                FROM (
                    SELECT week_start, {value_expr} AS x, true AS is_new FROM weekly
                    UNION ALL
                    SELECT week_start, {value_expr}, false
                    FROM {parts.MOVIES}, (SELECT DISTINCT week_start FROM weekly))
                WHERE x IS NOT NULL GROUP BY week_start, x)
            GROUP BY week_start) USING (week_start)
        GROUP BY week_start"""


WEEKLY_DRIFT = f"""{DELIVERIES_CTE},
    weekly AS MATERIALIZED (
        SELECT date_trunc('week', delivered_at)::DATE AS week_start, typed.*
        FROM typed JOIN movie_files USING (file_id))
    {parts.union_all(*map(_column_drift_sql, COMPARED_COLUMNS))}"""
