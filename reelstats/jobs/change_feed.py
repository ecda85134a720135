"""Jobs that apply the change feed to stored tables."""

from datetime import date
from functools import partial
from itertools import accumulate, dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelstats.functions.periods import week_of
from reelstats.operators.changes import apply_updates, score_history, weekly_genre_stats
from reelstats.sources.folders import COMPLETE_MARKER, is_complete, mark_complete
from reelstats.sources.results import run_concurrently, store
from reelstats.sources.tables import create_empty_df
from reelstats.sources.versioned import SnapshotTable
from reelstats.workspace import checkpoint_rows, compute_num_partitions, with_settings

WEEKLY_SCHEMA = (
    StructType()
    .add("week_start", "date")
    .add("genre_list", "string")
    .add("movie_count", "long")
    .add("avg_rating", "double")
)

_ROWS_PER_PARTITION = 2**18


def merge_updates(initial: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Merge ``updates`` into the catalogue stored at ``output`` and return the merged table.

    ``initial`` is the base catalogue if no snapshot exists yet. The result is published as a new
    version, so an interrupted run leaves the previous version intact and can be retried.
    """
    spark = initial.sparkSession
    table = SnapshotTable(spark, output, initial.schema)
    version = table.latest_version()
    catalog = table.read(version) if version >= 0 else initial
    # Scale shuffle partitions with the row count. Disable AQE coalescing, which would run the
    # lookup of new ids in a single task because it is small in bytes despite covering every film.
    num_partitions = compute_num_partitions(
        spark, catalog.count() + updates.count(), _ROWS_PER_PARTITION
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, shuffle_conf):
        table.publish(apply_updates(catalog, updates), version + 1)
    return table.read(version + 1)


def write_score_history(updates: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite ``<output>/history`` with the validity intervals of each film's scores."""
    return {"history": store(score_history(updates), f"{output}/history")}


def refresh_genre_stats(
    catalog: DataFrame, updates: DataFrame, output: str, rerun_from: date = date.max
) -> DataFrame:
    """Write genre statistics for each week that received updates and return all weeks.

    Processing resumes at the first incomplete week, or at ``rerun_from`` if that is earlier. Each
    completion marker's name includes the cumulative update count up to the end of its week, so
    late-arriving updates invalidate the marker and the week is reprocessed.
    """
    spark = catalog.sparkSession
    update_counts = dict(updates.groupBy(week_of(col("received_at"))).count().collect())
    weeks = sorted(update_counts)
    if not weeks:
        return create_empty_df(spark, WEEKLY_SCHEMA)
    partition_paths = {week: f"{output}/week_start={week}" for week in weeks}
    cumulative_counts = accumulate(update_counts[week] for week in weeks)
    markers = {
        week: f"{COMPLETE_MARKER}_{count}"
        for week, count in zip(weeks, cumulative_counts)
    }

    def is_week_complete(week: date) -> bool:
        return week < rerun_from and is_complete(
            spark, partition_paths[week], markers[week]
        )

    def write_partition(stats_df: DataFrame, week: date) -> None:
        store(
            stats_df.where(col("week_start") == week).drop("week_start"),
            partition_paths[week],
        )
        mark_complete(spark, partition_paths[week], markers[week])

    pending_weeks = list(dropwhile(is_week_complete, weeks))
    if pending_weeks:
        stats_df = checkpoint_rows(weekly_genre_stats(catalog, updates, pending_weeks))
        run_concurrently(
            spark, [partial(write_partition, stats_df, week) for week in pending_weeks]
        )
    stored_df = (
        spark.read.schema(WEEKLY_SCHEMA)
        .option("basePath", output)
        .parquet(*partition_paths.values())
    )
    return stored_df.select(*WEEKLY_SCHEMA.names)
