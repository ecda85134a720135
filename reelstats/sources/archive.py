"""Restore CSV files from archive tables for downstream use or replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from reelstats.workspace import ensure_parallelism

# Above this many subfolders, Spark's parallel partition discovery starts one task per subfolder.
_FILES_PER_GROUP = 32


def restore_deliveries(files: DataFrame, folder: str, keep_ids: bool = False) -> str:
    """Write each archived delivery to a separate file in a new folder and return the folder.

    The records are preserved, but the files are not byte-identical to the originals: Spark names
    them ``part-….txt`` and appends a newline, adding an empty line that readers skip. The original
    names remain in the archive. With ``keep_ids``, output is partitioned as ``lot=<m>/file_id=<n>``.
    """
    partition_columns = ["lot", "file_id"] if keep_ids else []
    files_with_lot = files.withColumn("lot", floor(col("file_id") / _FILES_PER_GROUP))
    writer = ensure_parallelism(
        files_with_lot.select(*partition_columns, "csv_text")
    ).write.partitionBy(*partition_columns)
    writer.option("maxRecordsPerFile", 1).text(folder)
    return folder


def restore_listings(lines: DataFrame, folder: str) -> str:
    """Write the archived listing lines to text files in a new folder and return the folder.

    Every line is a complete record or a header, so lines are not grouped by ``file_name`` or
    sorted by ``line_id``. All lines are preserved, but the original file boundaries are not.
    """
    lines.select("line_text").write.text(folder)
    return folder
