"""Streaming ingestion of CSV deliveries."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelstats.operators.cleaning import label_unknown_genres, rated
from reelstats.sources.csv_files import (
    MISSING_MARKERS,
    read_fields,
    extract_text_columns,
    build_column_casts,
)
from reelstats.sources.tables import MOVIES
from reelstats.sources.versioned import AppendTable
from reelstats.streaming.job import StreamJob
from reelstats.workspace import cached

_FILE_ID = StructField("file_id", LongType())
_FILE_PATH = StructField("file_path", StringType())


class DeliveryIngest(StreamJob):
    """Ingests files from ``watch_folder``: rated records go to the catalogue, others to rejects.

    The stream contains only file paths, a bounded number per micro-batch. The batch reader opens
    the files, so a very large delivery is still split across tasks. Missing years are not imputed,
    because the most frequent year is unknown until all data has arrived.
    """

    # Spark would otherwise start one task per file just to look up its size.
    preferred_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.catalog = AppendTable(
            spark, f"{folder}/catalog", StructType([_FILE_ID, *MOVIES.schema])
        )
        self.rejects = AppendTable(
            spark,
            f"{folder}/rejects",
            StructType([_FILE_ID, _FILE_PATH, *MOVIES.schema]),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        paths = [_escape_wildcards(row.path) for row in batch_df.collect()]
        column_names = MOVIES.schema.names
        typed_df = (
            read_fields(batch_df.sparkSession, paths, column_names)
            .select(
                "file_id",
                "file_path",
                *extract_text_columns(column_names, MISSING_MARKERS),
            )
            .withColumns(build_column_casts(MOVIES.schema))
        )
        with cached(typed_df) as records_df:
            self.rejects.append(
                records_df.where(col("rating_score").isNull()), batch_id
            )
            self.catalog.append(label_unknown_genres(rated(records_df)), batch_id)

    def result(self) -> DataFrame:
        return self.catalog.read()


def _escape_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
