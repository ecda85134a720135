"""Validation rules for malformed CSV records and invalid catalogue values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, count_if, size, when
from pyspark.sql.types import NumericType, StructField, StructType

from reelstats.functions.columns import column, explode_structs, record, nan_to_null
from reelstats.functions.numbers import parse_number
from reelstats.sources.csv_files import (
    MISSING_MARKERS,
    extract_text_columns,
    build_column_casts,
)
from reelstats.sources.csv_records import with_fields

SCORE_RANGE = (0.0, 10.0)
YEAR_RANGE = (1888, 2100)

ACCEPTED = "accepted"
VERDICTS = ("wrong_width", "bad_number", "no_id", ACCEPTED)


def with_violations(movies_df: DataFrame) -> DataFrame:
    """Add a ``violations`` array with the name and offending value of each failed rule.

    Missing values are not treated as violations.
    """
    score = nan_to_null(movies_df, "rating_score")
    votes = col("rating_count")
    year = col("year")
    rules = [
        ("score_range", ~score.between(*SCORE_RANGE), score),
        ("negative_votes", votes < 0, votes),
        ("year_range", ~year.between(*YEAR_RANGE), year),
        ("score_without_votes", score.isNotNull() & (votes == 0), score),
    ]
    violations = [
        when(is_violated, record(rule_name=name, bad_value=value.cast("double")))
        for name, is_violated, value in rules
    ]
    return movies_df.withColumn("violations", array_compact(array(*violations)))


def validate_records(
    records_df: DataFrame, schema: StructType, id_col: str
) -> DataFrame:
    """Parse raw CSV records into ``schema`` and add ``is_multiline`` and ``verdict`` columns.

    The verdict is the first match in ``VERDICTS``, or null for a header. The raw text is
    retained only for rejected records.
    """
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    non_null_flags = array(*(column(name).isNotNull() for name in numeric_cols))
    verdict = (
        when(col("is_header"), None)
        .when(size("fields") != len(schema), "wrong_width")
        .when(non_null_flags != col("given_as_text"), "bad_number")
        .when(column(id_col).isNull(), "no_id")
        .otherwise(ACCEPTED)
    )
    raw_text = col("record")
    return (
        with_fields(records_df)
        .select("*", *extract_text_columns(schema.names, MISSING_MARKERS))
        .withColumns({"given_as_text": non_null_flags, **build_column_casts(schema)})
        .withColumn("verdict", verdict)
        .withColumn("is_multiline", raw_text.contains("\n") | raw_text.contains("\r"))
        .withColumn("record", when(col("verdict") != ACCEPTED, raw_text))
        .drop("fields", "given_as_text")
    )


def count_verdicts_per_file(validated_df: DataFrame) -> DataFrame:
    """Count validated records per file by verdict. Header-only files appear with zero counts."""
    is_record = ~col("is_header")
    return validated_df.groupBy("file_id", "file_path").agg(
        count_if(is_record).alias("record_count"),
        count_if(is_record & col("is_multiline")).alias("multiline_count"),
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS),
    )


def count_unparseable_numbers(
    raw_df: DataFrame,
    schema: StructType,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Count occurrences of each unparseable string per numeric column of ``schema``.

    Missing-value markers are excluded, so the counts reflect actual data loss in a typed load.
    """

    def build_parse_error(field: StructField) -> Column:
        raw_text = column(field.name)
        is_unparseable = (
            raw_text.isNotNull() & parse_number(raw_text, field.dataType).isNull()
        )
        return record(column_name=field.name, field_text=when(is_unparseable, raw_text))

    numeric_fields = (
        field for field in schema if isinstance(field.dataType, NumericType)
    )
    return (
        raw_df.select(explode_structs(map(build_parse_error, numeric_fields)))
        .where(
            col("field_text").isNotNull() & ~col("field_text").isin(*missing_markers)
        )
        .groupBy("column_name", "field_text")
        .agg(count("*").alias("record_count"))
    )
