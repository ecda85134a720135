"""Merge the catalogue's change feed and derive history from it.

A movie's latest update is determined by ``updated_at``, with the greatest ``update_id`` breaking
ties, so out-of-order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from reelstats.functions.columns import (
    array_literal,
    explode_structs,
    record,
    replace_nan_with_null,
)
from reelstats.functions.periods import week_of
from reelstats.operators.cleaning import UNKNOWN_GENRE, rated
from reelstats.operators.genres import explode_genres
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups, get_top_n_per_group
from reelstats.operators.scores import count_and_mean_aggs
from reelstats.workspace import stage

UPDATED_COLUMNS = ("title", "year", "rating_score", "rating_count", "genres")


def latest_update_values(value_cols: Sequence[str]) -> Column:
    """Build an aggregate expression that returns the latest update's ``value_cols`` as a struct."""
    return max_by(struct(*value_cols), struct("updated_at", "update_id"))


def get_latest_updates(
    updates: DataFrame,
    value_cols: Sequence[str],
    key_cols: Sequence[str] = ("movie_id",),
) -> DataFrame:
    """Return the ``value_cols`` of the latest update for each key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated in every task.
    """
    latest = latest_update_values(value_cols).alias("row")
    return (
        replace_nan_with_null(updates)
        .groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "row.*")
    )


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the catalogue and delete movies marked as removed.

    An update overwrites its columns, even with nulls, in every row with its ID. Other columns are
    unchanged.
    """
    changes = stage(get_latest_updates(updates, ["removed", *UPDATED_COLUMNS]))
    change_lookup = changes.select(
        "movie_id", struct("removed", *UPDATED_COLUMNS).alias("change")
    )
    change = col("change")
    new_values = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in UPDATED_COLUMNS
    }
    updated_catalog = (
        join_lookup(replace_nan_with_null(catalog), change_lookup, ["movie_id"], "left")
        .where(change.isNull() | ~change["removed"])
        .withColumns(new_values)
        .drop("change")
    )
    existing_ids = catalog.select("movie_id").distinct()
    inserts = changes.where(~col("removed")).join(existing_ids, "movie_id", "left_anti")
    return updated_catalog.unionByName(
        inserts.drop("removed"), allowMissingColumns=True
    )


def score_history(updates: DataFrame) -> DataFrame:
    """Build each movie's SCD Type 2 history of scores and removals. The last period is open-ended."""
    removed = col("removed")
    state = record(removed=removed, rating_score=when(~removed, col("rating_score")))
    deduplicated = get_latest_updates(
        updates, ["removed", "rating_score"], ["movie_id", "updated_at"]
    )
    states = deduplicated.select(
        "movie_id", col("updated_at").alias("valid_from"), state.alias("state")
    )
    periods = (
        OrderedGroups.of(states, ["movie_id"], "valid_from")
        .with_previous("state", "earlier_state")
        .where(~col("state").eqNullSafe(col("earlier_state")))
        .with_next("valid_from", "valid_to")
    )
    return periods.rows.select("movie_id", "valid_from", "valid_to", "state.*")


def weekly_vote_gainers(updates: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top movies by gain in closing vote count since their previous close."""
    vote_updates = updates.where(~col("removed") & col("rating_count").isNotNull())
    closing_counts = get_latest_updates(
        vote_updates.withColumn("week_start", week_of(col("updated_at"))),
        ["rating_count"],
        ["movie_id", "week_start"],
    )
    previous_count = lag("rating_count").over(
        Window.partitionBy("movie_id").orderBy("week_start")
    )
    gains = closing_counts.withColumn("vote_gain", col("rating_count") - previous_count)
    order_by = [desc("vote_gain"), "movie_id"]
    return get_top_n_per_group(
        gains.where(col("vote_gain") > 0), ["week_start"], order_by, limit
    ).select("week_start", "place", "movie_id", "rating_count", "vote_gain")


def weekly_genre_stats(
    catalog: DataFrame, updates: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Compute genre statistics as of the end of each week in ``weeks``, identified by its Monday.

    To avoid rebuilding the catalogue per week, its rows are counted once, each change adds its new
    values and retracts the ones it replaces, and the deltas are summed cumulatively by week.
    """
    genre_deltas = explode_genres(
        rated(_compute_row_deltas(catalog, updates)), "genre_list"
    )
    score_window = Window.partitionBy("genre_list", "rating_score").orderBy("since")
    running_counts = (
        genre_deltas.where(col("genre_list") != UNKNOWN_GENRE)
        .withColumn("since", greatest("since", lit(min(weeks))))
        .groupBy("genre_list", "rating_score", "since")
        .agg(F.sum("copies").alias("difference"))
        .withColumns(
            {
                "copies": F.sum("difference").over(score_window),
                "until": lead("since").over(score_window),
            }
        )
        .where(col("copies") > 0)
    )

    def is_in_effect(week: Column) -> Column:
        return (week >= col("since")) & (col("until").isNull() | (week < col("until")))

    week_starts = array_literal([week.isoformat() for week in weeks], "date")
    return (
        running_counts.select(
            "*", explode(F.filter(week_starts, is_in_effect)).alias("week_start")
        )
        .groupBy("week_start", "genre_list")
        .agg(*count_and_mean_aggs(col("copies")))
    )


def _compute_row_deltas(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return signed row count deltas (``copies``) for ``genres, rating_score``.

    Each delta takes effect in the week ``since``, which is null for the initial snapshot.
    """
    value_cols = ["genres", "rating_score"]
    weekly_updates = get_latest_updates(
        updates.withColumn("since", week_of(col("received_at"))),
        ["updated_at", "update_id", "removed", *value_cols],
        ["movie_id", "since"],
    )
    movie_window = Window.partitionBy("movie_id").orderBy("since")
    version = struct("updated_at", "update_id")
    row_count = coalesce("count", lit(1))
    update_periods = (
        weekly_updates.withColumn(
            "is_news", version == F.max(version).over(movie_window)
        )
        .where("is_news")
        .withColumn("until", lead("since").over(movie_window))
        .where(~col("removed"))
        .join(catalog.groupBy("movie_id").count(), "movie_id", "left")
        .select(*value_cols, "since", "until", row_count.alias("copies"))
    )
    first_changes = updates.groupBy("movie_id").agg(
        week_of(F.min("received_at")).alias("until")
    )
    initial_periods = join_lookup(
        catalog.select("movie_id", *value_cols), first_changes, ["movie_id"], "left"
    )
    periods = update_periods.unionByName(
        initial_periods.select(*value_cols, "until", lit(1).alias("copies")),
        allowMissingColumns=True,
    )
    addition = record(since=col("since"), copies=col("copies"))
    retraction = record(
        since=col("until"), copies=when(col("until").isNotNull(), -col("copies"))
    )
    return periods.select(*value_cols, explode_structs([addition, retraction])).where(
        col("copies").isNotNull()
    )
