"""Marker files and directory listings on any file system Spark is configured to access."""

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def mark_complete(
    spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER
) -> None:
    """Create an empty marker file in ``folder``. Overwriting the folder removes the marker."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    file_system.create(marker_path, True).close()


def is_complete(
    spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER
) -> bool:
    """Return whether the marker file exists in ``folder``."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    return file_system.exists(marker_path)
