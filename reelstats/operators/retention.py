"""Weekly cohort retention of visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from reelstats.functions.periods import week_of
from reelstats.operators.visits import filter_visits


def compute_visitor_retention(requests_df: DataFrame) -> DataFrame:
    """Return active clients and retention rate for each cohort and week with at least one visit.

    A client's cohort is the week of its first visit; visits without a client ID are dropped.
    Partial aggregation deduplicates each client per week before the shuffle, which limits skew.
    """
    client_weeks_df = filter_visits(requests_df).select(
        "client_id", week_of(col("requested_at")).alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        client_weeks_df.dropna()
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_clients"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_clients") / col("cohort_size"))
        .select(
            "cohort_week", "weeks_later", "cohort_size", "active_clients", "retention"
        )
    )
