"""Base class for streaming jobs, handling the output folder, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# For state that grows with the data: store it off-heap and checkpoint only the changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For state of a few hundred rows: avoid writing a file in each of 200 partitions per micro-batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``folder``. Reuse the folder to resume.

    Each micro-batch's output is written with the batch ID as the table version. Spark replays an
    interrupted batch, but a committed version is never rewritten and each batch depends only on
    the previous version, which gives exactly-once results.

    No job sets a watermark, because rows must be counted however late they arrive.
    """

    output_mode = "append"
    # Spark config defaults for this job's query only. Values set on the session take precedence.
    preferred_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful aggregation."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch. Safe to call while the job runs."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.publish)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        with _use_default_settings(stream_df.sparkSession, self.preferred_settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
