"""Streaming jobs over the request log: total visits, hourly metrics and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from reelstats.functions.columns import explode_structs, record
from reelstats.functions.numbers import sum_or_zero
from reelstats.functions.periods import hour_of
from reelstats.operators import visits
from reelstats.sources.versioned import KeyedTable, SnapshotTable
from reelstats.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from reelstats.streaming.sessions import track_session_changes
from reelstats.streaming.tallies import deduplicate_stream


class VisitCounter(StreamJob):
    """Tracks the running total of visits. State never expires and requests are not deduplicated."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.total = SnapshotTable(spark, f"{folder}/total", "visits bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return visits.count_visits(stream_df)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.total.publish(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.total.read().agg(sum_or_zero("visits").alias("visits"))


class HourlyVisits(StreamJob):
    """Counts visits, distinct requests and distinct clients per clock hour, including late data.

    Seen IDs and hourly totals are keyed state, so a micro-batch reads and writes only its keys.
    """

    output_mode = "update"
    preferred_settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp_ntz, visits bigint, unique_visits bigint, client_count bigint",
            keys=["hour_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        visits_df = visits.filter_visits(stream_df).withColumn(
            "hour_start", hour_of(col("requested_at"))
        )
        request_key = record(is_client=False, id=col("request_id"))
        client_key = record(is_client=True, id=col("client_id"))
        ids_df = visits_df.select(
            "hour_start", explode_structs([request_key, client_key])
        ).dropna(subset="id")
        is_client = col("is_client")
        return (
            deduplicate_stream(ids_df)
            .unionByName(visits_df.select("hour_start"), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                count_if(is_client.isNull()).alias("visits"),
                count_if(~is_client).alias("unique_visits"),
                count_if(is_client).alias("client_count"),
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class VisitSessions(StreamJob):
    """Tracks each client's sessions. A late visit can extend or merge stored sessions of any age.

    Spark's session windows cannot do this without rewriting every session in every micro-batch.
    Instead, each micro-batch looks up its clients in keyed state and writes only changed sessions.
    """

    output_mode = "update"
    preferred_settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = visits.SESSION_GAP_MINUTES,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            "client_id bigint, first_visit timestamp_ntz, last_visit timestamp_ntz, visits bigint",
            keys=["client_id", "first_visit"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return track_session_changes(visits.filter_visits(stream_df), self.gap_minutes)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(batch_df, batch_id, is_deletion=col("is_replaced"))

    def result(self) -> DataFrame:
        return self.sessions.read()
