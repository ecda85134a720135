"""Parse delivered CSV files into records and fields using Spark's text source and SQL functions.

Spark's CSV source cannot read these files losslessly. With line separator auto-detection, it
converts CRLF inside quotes to LF; with an explicit separator, it misreads files that use the other
one. It also exposes neither the raw record nor its field count, and reads a multi-line file in a
single task.

This module assumes well-formed quoting: a line break ends a record if and only if an even number
of quotes precedes it. The same regex splits files of any size. A record ends at LF or end of file,
excluding one trailing CR. Empty records are skipped, and the first record is the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    try_url_decode,
    when,
)

from reelstats.sources.csv_blocks import align_to_record_boundaries
from reelstats.sources.tables import MOVIE_FILES
from reelstats.workspace import ensure_parallelism

# A CSV file, a folder of CSV files, a list of either, or a ``.parquet`` archive of CSV files.
Source = str | list[str]

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAX_UNSPLIT_BYTES = 64 * 1024 * 1024

_FILE_COLUMNS = ("file_id", "file_path", "delivered_at")
_RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*+"|"[^"]*?(?=\n?\z)|\r(?!\n|\z))++'
_FIELD_AND_COMMA_PATTERN = r'"?((?<=")(?:[^"]+|"")*+|[^,]*)"?,'


def split_fields(record: Column) -> Column:
    """Split a record into fields, leaving inner quotes escaped; see :func:`field_text`."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def field_text(index: int, null_values: Column) -> Column:
    """Return the unescaped ``fields[index]`` (zero-based), or null if absent or in ``null_values``.

    Quotes in ``null_values`` must be escaped by doubling, as they are in the fields.
    """
    field = get("fields", index)
    return when(
        ~array_contains(null_values, field), replace(field, lit('""'), lit('"'))
    )


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` column by applying :func:`split_fields` to ``record``."""
    # Unlike a projection, a generator is not inlined into every downstream filter and cast.
    return records_df.select(
        "*", explode(array(split_fields(col("record")))).alias("fields")
    )


def is_archive(source: Source) -> bool:
    """Return whether ``source`` is a Parquet archive with one CSV file per row."""
    return isinstance(source, str) and source.rstrip("/").endswith(".parquet")


def read_header(spark: SparkSession, source: Source) -> list[str]:
    """Return the column names from one file's header, or an empty list if there are no records."""
    if is_archive(source):
        text_df = MOVIE_FILES.read_path(spark, source).select(
            col("csv_text").alias("value")
        )
    else:
        text_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    first_record = regexp_extract(_strip_bom("value"), _RECORD_PATTERN, 0)
    headers = (
        text_df.where(first_record != "").select(split_fields(first_record)).take(1)
    )
    return [name.replace('""', '"') for (names,) in headers for name in names]


def read_records(
    spark: SparkSession, source: Source, max_unsplit_bytes: int = MAX_UNSPLIT_BYTES
) -> DataFrame:
    """Return ``file_id, file_path, delivered_at, is_header, record`` for each header and record.

    Files up to ``max_unsplit_bytes`` are parsed by one task; larger files are split across tasks.
    Archived files are read in place to avoid writing and listing millions of small files. Each is
    a single Parquet value, so it has to fit in one task anyway.
    """
    if is_archive(source):
        archive_df = MOVIE_FILES.read_path(spark, source).toDF(*_FILE_COLUMNS, "text")
        return _records_from_files(ensure_parallelism(archive_df))
    is_oversized = col("_metadata.file_size") > max_unsplit_bytes
    files_df = spark.read.text(source, wholetext=True, recursiveFileLookup=True)
    metadata_columns = ("_metadata.file_path", "_metadata.file_modification_time")
    small_files_df = files_df.where(~is_oversized).select(
        *metadata_columns, col("value").alias("text")
    )
    records_df = _records_from_files(_with_file_metadata(small_files_df))
    # Spark pushes the file size filter down to the file listing, so this check reads no data.
    if files_df.where(is_oversized).rdd.getNumPartitions() == 0:
        return records_df
    lines_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True).where(
        is_oversized
    )
    return records_df.unionByName(
        _records_from_chunks(_with_file_metadata(align_to_record_boundaries(lines_df)))
    )


def _records_from_files(files_df: DataFrame) -> DataFrame:
    chunk_columns = {"text": _strip_bom("text"), "opens_file": lit(True)}
    return _records_from_chunks(files_df.withColumns(chunk_columns))


def _records_from_chunks(chunks_df: DataFrame) -> DataFrame:
    matches = posexplode(regexp_extract_all("text", lit(_RECORD_PATTERN), 0))
    is_header = col("opens_file") & (col("position") == 0)
    records_df = chunks_df.select(
        *_FILE_COLUMNS, "opens_file", matches.alias("position", "record")
    )
    return records_df.select(*_FILE_COLUMNS, is_header.alias("is_header"), "record")


def _strip_bom(column_name: str) -> Column:
    """Strip a leading byte-order mark. Line-based reads already do this automatically."""
    has_bom = col(column_name).startswith(BYTE_ORDER_MARK)
    return when(has_bom, substr(column_name, lit(2))).otherwise(col(column_name))


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``delivered_at`` and ``file_id`` (from the folder, else the file name's last number)."""
    id_from_folder = regexp_extract("file_path", r"/file_id=(-?[0-9]+)/[^/]*\z", 1)
    id_from_name = regexp_extract(try_url_decode("file_path"), r"([0-9]+)[^/0-9]*\z", 1)
    raw_id = when(id_from_folder != "", id_from_folder).otherwise(id_from_name)
    delivered_at = col("file_modification_time").cast("timestamp_ntz")
    return files_df.withColumns(
        {"file_id": raw_id.try_cast("bigint"), "delivered_at": delivered_at}
    )
