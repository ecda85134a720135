"""Filter, count and number the visits in the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, make_dt_interval, when

from reelstats.operators.ordered import OrderedGroups, add_row_numbers

# The route that increments the visit counter.
VISIT_PATH = "/api/count"
SESSION_GAP_MINUTES = 30


def filter_visits(requests_df: DataFrame) -> DataFrame:
    """Return requests whose path exactly matches ``VISIT_PATH``, regardless of status."""
    return requests_df.where(col("url_path") == VISIT_PATH)


def count_visits(requests_df: DataFrame) -> DataFrame:
    """Return a single row with the ``visits`` count (a running total for streaming input)."""
    return filter_visits(requests_df).agg(count("*").alias("visits"))


def add_visit_numbers(requests_df: DataFrame) -> DataFrame:
    """Number visits chronologically, both globally and per non-null ``client_id``."""
    visits_df = filter_visits(requests_df).select(
        "request_id", "requested_at", "client_id"
    )
    numbered_df = add_row_numbers(visits_df, ["requested_at", "request_id"], "visits")
    by_client = OrderedGroups.of(
        numbered_df.withColumn("own", lit(1)), ["client_id"], "visits"
    )
    client_visits = when(col("client_id").isNotNull(), col("own_before") + 1)
    return by_client.with_totals("own").rows.select(
        "visits", *visits_df.columns, client_visits.alias("client_visits")
    )


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))
