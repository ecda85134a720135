"""Read and write UTF-8 CSV files whose quoted fields may contain quotes and line breaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, trim, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reelstats.functions.columns import array_literal, column, replace_nan_with_null
from reelstats.functions.numbers import infer_narrowest_type, parse_number
from reelstats.sources.csv_records import (
    Source,
    field_text,
    read_header,
    read_records,
    split_fields,
    with_fields,
)
from reelstats.sources.tables import MOVIES, STREAM_OPTIONS

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INFERRED_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}

# Override Spark's defaults, which escape quotes with backslashes, trim whitespace on write, and
# drop NUL characters and auto-detect the line separator on read.
_EXPORT_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_READ_OPTIONS = {
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}
# The record limit keeps each part file small enough to be read back by one task.
_EXPORT_WRITE_OPTIONS = {"emptyValue": "", "maxRecordsPerFile": 100_000}


def extract_text_columns(
    column_names: Sequence[str], markers: Sequence[str] = ()
) -> list[Column]:
    """Extract ``fields`` as string columns; a field is null if absent, empty or in ``markers``."""
    null_values = array_literal(
        ["", *(marker.replace('"', '""') for marker in markers)], "string"
    )
    return [
        field_text(index, null_values).alias(name)
        for index, name in enumerate(column_names)
    ]


def build_column_casts(schema: StructType) -> dict[str, Column]:
    """Build casts from strings to ``schema`` types, keyed by column. Invalid values become null."""

    def cast_column(text: Column, data_type: DataType) -> Column:
        is_numeric = isinstance(data_type, NumericType)
        return parse_number(text, data_type) if is_numeric else text.try_cast(data_type)

    return {
        field.name: cast_column(column(field.name), field.dataType) for field in schema
    }


def read_fields(
    spark: SparkSession, source: Source, header: Sequence[str]
) -> DataFrame:
    """Read each record's ``fields`` and source file, validating every file against ``header``.

    A header mismatch fails the job, since the file's values would map to the wrong columns.
    """
    is_header = col("is_header")
    expected_header = array_literal(
        [name.replace('"', '""') for name in header], "string"
    )
    header_error = raise_error(concat(lit("Unexpected CSV header in "), "file_path"))
    is_header_mismatch = is_header & (split_fields(col("record")) != expected_header)
    return with_fields(
        read_records(spark, source).where(
            when(is_header_mismatch, header_error).otherwise(~is_header)
        )
    )


def _read_by_header(spark: SparkSession, source: Source) -> tuple[DataFrame, list[str]]:
    """Return the parsed records and header, using the catalog's columns if there are no files."""
    header = read_header(spark, source) or MOVIES.schema.names
    return read_fields(spark, source, header), header


def read_csv_text(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``source`` with all columns as strings, taking column names from the header."""
    records, header = _read_by_header(spark, source)
    return records.select(*extract_text_columns(header))


def read_csv(
    spark: SparkSession,
    source: Source,
    schema: StructType | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read ``source``, taking column names from the header and types from ``schema``.

    Types not declared in ``schema`` are inferred from all values in an extra pass. Malformed
    records are kept: invalid or missing fields become null and extra fields are ignored.
    """
    records, header = _read_by_header(spark, source)
    text_df = records.select(*extract_text_columns(header, markers))
    fields = {field.name: field for field in schema or () if field.name in header}
    undeclared = [name for name in header if name not in fields]
    if undeclared:
        inferred_types = text_df.agg(
            *(infer_narrowest_type(column(name)) for name in undeclared)
        ).first()
        for name, type_name in zip(undeclared, inferred_types):
            fields[name] = StructField(name, _INFERRED_TYPES[type_name])
    return text_df.withColumns(build_column_casts(StructType(list(fields.values()))))


def read_listings(
    spark: SparkSession, source: str, column_names: Sequence[str]
) -> DataFrame:
    """Read CSV files with one record per line, returning all columns as strings.

    These files are splittable, so even large ones need no shuffle. Listings are often
    concatenated, so header lines are skipped wherever they appear, as are lines of only spaces.
    """
    lines = spark.read.text(source, recursiveFileLookup=True).toDF("record")
    records = lines.where(
        (trim("record") != "") & (col("record") != ",".join(column_names))
    )
    return with_fields(records).select(*extract_text_columns(column_names))


def watch_folder(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the ``path`` of each file that arrives under ``folder`` without opening the file."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, **(STREAM_OPTIONS | options))
        .load(folder)
        .select("path")
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers, writing text verbatim and NaN as empty."""
    writer = replace_nan_with_null(rows).write.options(
        **_EXPORT_DIALECT, **_EXPORT_WRITE_OPTIONS
    )
    writer.csv(folder, mode="overwrite")


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on records that do not match ``schema``."""
    return spark.read.options(**_EXPORT_DIALECT, **_EXPORT_READ_OPTIONS).csv(
        folder, schema=schema
    )
