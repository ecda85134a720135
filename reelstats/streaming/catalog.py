"""Streaming jobs over incoming catalogue rows. Each converges to its batch counterpart's result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelstats.operators.cleaning import weighted_mode, rated
from reelstats.operators.genres import explode_genres, aggregate_genre_totals
from reelstats.operators.scores import count_by_score
from reelstats.operators.trends import aggregate_year_totals
from reelstats.operators.words import count_words
from reelstats.sources.versioned import KeyedTable, SnapshotTable
from reelstats.streaming.job import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamJob,
)
from reelstats.workspace import cached


class GenreStats(StreamJob):
    """Tracks rated row count and mean score per genre. State is one counter per genre and score."""

    output_mode = "complete"
    preferred_settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.stats = SnapshotTable(
            spark,
            f"{folder}/stats",
            "genre_list string, movie_count bigint, avg_rating double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_by_score(
            explode_genres(rated(stream_df), "genre_list"), "genre_list"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stats.publish(aggregate_genre_totals(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.stats.read()


class YearTrend(StreamJob):
    """Tracks rated row count and mean score per year.

    Rows with a null year are counted separately in state and imputed on every publish, so they are
    reassigned whenever the most frequent year changes.
    """

    output_mode = "complete"
    preferred_settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.trend = SnapshotTable(
            spark, f"{folder}/trend", "year int, movie_count bigint, avg_rating double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_by_score(rated(stream_df), "year")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as counts_df:
            year_counts_df = counts_df.groupBy("year").agg(
                F.sum("copies").alias("copies")
            )
            mode_year = year_counts_df.agg(
                weighted_mode(col("year"), col("copies"))
            ).scalar()
            imputed_df = counts_df.withColumn("year", coalesce("year", mode_year))
            self.trend.publish(aggregate_year_totals(imputed_df), batch_id)

    def result(self) -> DataFrame:
        return self.trend.read()


class WordCounts(StreamJob):
    """Counts words in the summaries. Each micro-batch upserts only the counts that changed."""

    output_mode = "update"
    preferred_settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark, f"{folder}/counts", "word string, word_count bigint", keys=["word"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
