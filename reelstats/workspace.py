"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright

from reelstats.functions.columns import array_literal
from reelstats.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A bucket should be no larger than a shuffle partition, which by default is half an input split.
_BUCKETS_PER_TASK = 2

_staged_folders: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelstats-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by Spark application."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/reelstats-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet staging table.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so
    Spark broadcasts it only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _write_staged(rows)[0]


def release_staged(spark: SparkSession) -> None:
    """Delete only the staging tables created by :func:`stage` in this process.

    Results are lazy and may still read those tables, so call this only after they are written.
    """
    for folder in list(_staged_folders):
        _delete_staged(spark, folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table on exit; results must be written inside the block.

    For wide tables this outperforms a cache, which must read all columns once it spills to disk.
    """
    staged_df, folder = _write_staged(rows)
    try:
        yield staged_df
    finally:
        _delete_staged(rows.sparkSession, folder)


def stage_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Stage ``rows`` as a bucketed table for use with :func:`enable_bucketed_joins`.

    ``key`` names a column produced by :func:`compute_bucket_key`.
    """
    return _write_buckets(rows, key)[0]


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like :func:`stage_in_buckets`, but delete the table on exit."""
    staged_df, folder = _write_buckets(rows, key)
    try:
        yield staged_df
    finally:
        _delete_staged(rows.sparkSession, folder)


class RollingStage:
    """Stages the state of each loop iteration, keeping only the latest in the shared folder."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Stage ``state_df``, which may read the previous state, then delete the previous state."""
        previous_folder = self._folder
        staged_df, self._folder = _write_staged(state_df)
        if previous_folder is not None:
            _delete_staged(state_df.sparkSession, previous_folder)
        return staged_df


def _write_staged(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = new_folder(spark, "stage")
    rows.write.parquet(folder)
    _staged_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder


def _write_buckets(rows: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Write ``rows`` bucketed by ``key`` and return the table and its folder.

    Spark reads bucketing metadata only from the catalog, so the table is registered there. The
    entry can be dropped once the table has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.reelstats_{uuid.uuid4().hex}"
    folder = new_folder(spark, "stage")
    # A task that stays below this number of open files does not need to sort its rows by bucket.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_BUCKETS_PER_TASK + 1)
    }
    with with_settings(spark, writer_conf):
        rows.write.bucketBy(_get_num_buckets(spark), key).saveAsTable(
            table_name, "parquet", path=folder
        )
    _staged_folders.append(folder)
    try:
        return spark.table(table_name), folder
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_num_buckets(spark: SparkSession) -> int:
    initial_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return _BUCKETS_PER_TASK * int(
        initial_num or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _delete_staged(spark: SparkSession, folder: str) -> None:
    _staged_folders.remove(folder)
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete a query's shuffle files as soon as its result is written."""
    return with_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def compute_bucket_key(spark: SparkSession, id_col: str) -> Column:
    """Return a bucket key that assigns buckets to tasks round-robin, two per task.

    ``id_col`` comes from ``monotonically_increasing_id``, whose upper 31 bits are the partition ID.
    """
    n_buckets = _get_num_buckets(spark)
    # Bucketing is hash-based, so raw partition IDs would skew some buckets and leave others empty.
    candidate_keys = spark.range(8 * n_buckets, numPartitions=1)
    key_per_bucket = candidate_keys.groupBy(pmod(F.hash("id"), n_buckets)).agg(
        F.min("id")
    )
    keys = sorted(key for _, key in key_per_bucket.collect())
    key_index = (
        shiftright(id_col, 33) * _BUCKETS_PER_TASK + col(id_col) % _BUCKETS_PER_TASK
    )
    return array_literal(keys, "long")[key_index % len(keys)]


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, avoid shuffling a bucketed table if the join keys include its key."""
    return with_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the partition count for ``total_size`` with at most ``max_partition_size`` in each.

    The count is rounded up to use all cores, unless that would make the partitions too small.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_partitions = total_size / max_partition_size
    return max(
        1,
        min(
            math.ceil(min_partitions / n_cores) * n_cores,
            math.ceil(min_partitions * 16),
        ),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work.

    A scan that already has a split for every core is returned unchanged, so large inputs never
    incur an extra shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)
