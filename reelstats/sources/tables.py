"""Definitions and schemas of the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STREAM_OPTIONS = {
    # Process a large backlog in bounded micro-batches so an interruption does not lose all progress.
    "maxFilesPerTrigger": 10_000,
    # By default, Spark skips new files that are over a week older than the latest file seen.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Table:
    """A table stored as ``<data_dir>/<name>.parquet``, either one file or a folder of files."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet data at ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` as a stream."""
        # The streaming source rejects a single file path but accepts a glob matching only that file.
        return self.stream_path(spark, f"{data_dir}/{{{self.name}.parquet}}")

    def stream_path(
        self, spark: SparkSession, path: str, **options: object
    ) -> DataFrame:
        """Stream the files that arrive at ``path``, passing ``options`` to the file source."""
        reader = spark.readStream.schema(self.schema).options(
            **(STREAM_OPTIONS | options)
        )
        return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so it can prune joins and unions with it."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _define_table(name: str, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


MOVIES = _define_table(
    "movies",
    movie_id=LongType(),
    title=StringType(),
    original_title=StringType(),
    year=IntegerType(),
    rating_score=DoubleType(),
    rating_count=LongType(),
    genres=StringType(),
    countries=StringType(),
    directors=StringType(),
    runtime_minutes=IntegerType(),
    summary=StringType(),
)
# Catalogue columns shown in previews and listings and required by the standard analyses.
MAIN_COLUMNS = ("movie_id", "title", "year", "rating_score", "rating_count", "genres")

MOVIE_FILES = _define_table(
    "movie_files",
    file_id=LongType(),
    file_name=StringType(),
    delivered_at=TimestampNTZType(),
    csv_text=StringType(),
)
MOVIE_LINES = _define_table(
    "movie_lines", line_id=LongType(), file_name=StringType(), line_text=StringType()
)
MOVIE_UPDATES = _define_table(
    "movie_updates",
    update_id=LongType(),
    updated_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    removed=BooleanType(),
    movie_id=LongType(),
    title=StringType(),
    year=IntegerType(),
    rating_score=DoubleType(),
    rating_count=LongType(),
    genres=StringType(),
)
WEB_REQUESTS = _define_table(
    "web_requests",
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    client_id=LongType(),
    url_path=StringType(),
    http_status=IntegerType(),
)
GENRE_SPELLINGS = _define_table(
    "genre_spellings", spelling=StringType(), genre=StringType()
)
STOP_WORDS = _define_table("stop_words", word=StringType())
