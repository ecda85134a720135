"""Streaming jobs over the catalogue's change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    pmod,
    struct,
    when,
)

from reelstats.functions.columns import explode_structs, record, nan_to_null
from reelstats.functions.lists import split_list
from reelstats.operators.changes import UPDATED_COLUMNS, latest_update_values
from reelstats.operators.cleaning import label_unknown_genres
from reelstats.operators.rankings import TOP_PER_GENRE_VOTE_THRESHOLD, genre_leaders
from reelstats.sources.versioned import KeyedTable, SnapshotTable
from reelstats.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from reelstats.streaming.tallies import deduplicate_stream
from reelstats.workspace import cached

# Hash genres into a fixed number of buckets so invalid genres cannot inflate the partition count.
_NUM_GENRE_BUCKETS = 32


class GenreLeaderboard(StreamJob):
    """Maintains the top movies per genre as votes, scores and genres change or movies are removed.

    Spark keeps each movie's latest update as state, and only eligible entries are stored, bucketed
    by genre. New rankings can usually be derived from the previous rankings and the changed movies
    alone. A genre's other entries are read only when its top-N list shrinks or its cutoff drops.
    """

    output_mode = "update"
    preferred_settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = 3,
        vote_threshold: int = TOP_PER_GENRE_VOTE_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.votes_above = vote_threshold
        movie_schema = "movie_id bigint, title string, rating_score double"
        self.entries = KeyedTable(
            spark,
            f"{folder}/entries",
            f"shelf int, genre_single string, {movie_schema}, places int",
            keys=["shelf", "genre_single", "movie_id"],
            shelf="shelf",
        )
        self.leaders = SnapshotTable(
            spark,
            f"{folder}/leaders",
            f"genre_single string, rank_in_genre int, {movie_schema}",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit a row for each changed movie and each genre it has ever been eligible in.

        ``places`` is the number of times the movie now lists the genre, or 0 if no longer eligible.
        """
        has_score = nan_to_null(stream_df, "rating_score").isNotNull()
        is_eligible = (
            ~col("removed") & has_score & (col("rating_count") > self.votes_above)
        )
        entry = struct("title", "rating_score", split_list("genres").alias("genres"))
        seen_genres = array_distinct(flatten(collect_set("entry.genres")))
        matching_genres = F.filter(
            "now.entry.genres", lambda genre: genre == col("genre_single")
        )
        return (
            label_unknown_genres(stream_df)
            .withColumn("entry", when(is_eligible, entry))
            .groupBy("movie_id")
            .agg(
                latest_update_values(["entry"]).alias("now"), seen_genres.alias("ever")
            )
            .withColumn("genre_single", explode("ever"))
            .withColumns(
                {
                    "shelf": _genre_bucket(),
                    "places": coalesce(array_size(matching_genres), lit(0)),
                }
            )
            .select(
                *self.entries.keys,
                "now.entry.title",
                "now.entry.rating_score",
                "places",
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changes_df:
            self.entries.upsert(changes_df, batch_id, is_deletion=col("places") == 0)
            previous_df = self.leaders.read(batch_id - 1)
            unchanged_df = previous_df.join(changes_df, "movie_id", "left_anti").drop(
                "rank_in_genre"
            )
            updated_df = genre_leaders(
                _explode_repeated_genres(changes_df).unionByName(unchanged_df),
                self.limit,
            )
            with cached(updated_df):
                self.leaders.publish(
                    self._with_weakened_rebuilt(previous_df, updated_df, batch_id),
                    batch_id,
                )

    def _with_weakened_rebuilt(
        self, previous_df: DataFrame, updated_df: DataFrame, version: int
    ) -> DataFrame:
        """Return ``updated_df``, recomputing genres where an unranked movie could enter the top N.

        Unchanged movies outside the top N rank no higher than the previous cutoff (the Nth entry),
        so they cannot enter while a full list stays full and its cutoff is no worse than before.
        """

        def get_cutoffs(leaders_df: DataFrame, alias: str) -> DataFrame:
            sort_key = struct(
                (-col("rating_score")).alias("deficit"), "movie_id"
            ).alias(alias)
            is_cutoff = col("rank_in_genre") == self.limit
            return leaders_df.where(is_cutoff).select("genre_single", sort_key)

        stale_genres_df = (
            get_cutoffs(previous_df, "before")
            .join(get_cutoffs(updated_df, "after"), "genre_single", "left")
            .where(col("after").isNull() | (col("after") > col("before")))
            .select("genre_single")
        )
        buckets = [
            bucket
            for (bucket,) in stale_genres_df.select(_genre_bucket())
            .distinct()
            .collect()
        ]
        if not buckets:
            return updated_df
        entries_df = self.entries.read(version).where(col("shelf").isin(buckets))
        ranked_df = genre_leaders(_explode_repeated_genres(entries_df), self.limit)
        recomputed_df = ranked_df.join(stale_genres_df, "genre_single", "left_semi")
        return updated_df.join(
            stale_genres_df, "genre_single", "left_anti"
        ).unionByName(recomputed_df)

    def result(self) -> DataFrame:
        return self.leaders.read()


class FeedQuality(StreamJob):
    """Counts missing values in the feed per update day and column, after deduplicating updates.

    Seen updates and daily totals are keyed state, so a micro-batch reads and writes only its keys.
    """

    output_mode = "update"
    preferred_settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = KeyedTable(
            spark,
            f"{folder}/days",
            "update_day date, column_name string, missing_count bigint, total_rows bigint",
            keys=["update_day", "column_name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates_df = stream_df.where(~col("removed")).select(
            col("updated_at").cast("date").alias("update_day"),
            "update_id",
            *(
                nan_to_null(stream_df, name).isNull().alias(name)
                for name in UPDATED_COLUMNS
            ),
        )
        missing_counts = (count_if(name).alias(name) for name in UPDATED_COLUMNS)
        column_stats = (
            record(column_name=name, missing_count=col(name))
            for name in UPDATED_COLUMNS
        )
        return (
            deduplicate_stream(updates_df)
            .groupBy("update_day")
            .agg(count("*").alias("total_rows"), *missing_counts)
            .select("update_day", explode_structs(column_stats), "total_rows")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        missing_ratio = col("missing_count") / col("total_rows")
        return self.days.read().withColumn("missing_ratio", missing_ratio)


def _genre_bucket() -> Column:
    return pmod(F.hash("genre_single"), lit(_NUM_GENRE_BUCKETS))


def _explode_repeated_genres(entries_df: DataFrame) -> DataFrame:
    """Emit one row per genre occurrence, so a movie that repeats a genre takes several ranks."""
    genre = explode(array_repeat("genre_single", "places")).alias("genre_single")
    return entries_df.select(genre, "movie_id", "title", "rating_score")
