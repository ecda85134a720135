"""Forecast hourly visits as the weekday's daily level times the hour's share of daily traffic.

Both are exponentially weighted averages over all earlier days, with high-traffic outliers capped.
Once visits are aggregated by hour, every table has at most one row per hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    hour,
    least,
    lit,
    make_dt_interval,
    map_from_entries,
    median,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from reelstats.functions.numbers import weighted_mean
from reelstats.models.clues import Predictions
from reelstats.operators.visits import filter_visits
from reelstats.workspace import stage

# A day's weight is multiplied by this factor for each week of age.
WEEKLY_DECAY = 0.7
# Daily totals are capped at this multiple of the median non-zero daily total.
BUSY_DAY_LIMIT = 1.6


def forecast_visits(requests: DataFrame) -> Predictions:
    """Forecast the last logged week and the following week, each using only earlier visits.

    Requests are deduplicated. The evaluation compares RMSE on the held-out week with a seasonal
    naive baseline that repeats the previous week. The forecast is empty if there are no visits,
    and a week's predictions are null if no visits precede it.
    """
    requested_at = col("requested_at")
    visits = filter_visits(requests).select(
        "request_id",
        requested_at.cast("date").alias("day"),
        hour(requested_at).alias("hour"),
    )
    hourly_visits = stage(
        visits.distinct().groupBy("day", "hour").agg(count("*").alias("visits"))
    )
    date_range = hourly_visits.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).dropna()
    origins = array(date_sub("last_day", 6), date_add("last_day", 1))
    weeks = stage(date_range.withColumn("origin", explode(origins)))
    daily_levels, hourly_shares = _fit_seasonal_profiles(weeks, hourly_visits)

    lagged_visits = hourly_visits.select(
        date_add("day", 7).alias("day"), "hour", "visits"
    )
    forecast_grid = (
        weeks.withColumn("day", explode(sequence("origin", date_add("origin", 6))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(daily_levels, "origin", "left")
        .join(hourly_shares, ["origin", "hour"], "left")
        .join(hourly_visits, ["day", "hour"], "left")
        .join(
            lagged_visits.withColumnRenamed("visits", "baseline"),
            ["day", "hour"],
            "left",
        )
        .fillna(0, ["visits", "baseline", "share"])
    )
    level = coalesce(col("by_weekday")[weekday("day")], "overall")
    day_start = col("day").cast("timestamp_ntz")
    predictions = stage(
        forecast_grid.select(
            (day_start + make_dt_interval(hours="hour")).alias("hour_start"),
            when(col("day") <= col("last_day"), col("visits")).alias("visits"),
            (level * col("share")).alias("predicted_visits"),
            "baseline",
        )
    )

    def compute_rmse(prediction_col: str) -> Column:
        return sqrt(avg((col("visits") - col(prediction_col)) ** 2))

    evaluation = predictions.agg(
        count("visits").alias("held_out_hours"),
        compute_rmse("predicted_visits").alias("root_mean_squared_error"),
        compute_rmse("baseline").alias("baseline_error"),
    )
    return Predictions(predictions.drop("baseline").orderBy("hour_start"), evaluation)


def _fit_seasonal_profiles(
    weeks: DataFrame, hourly_visits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute daily levels (``by_weekday`` and ``overall``) and hourly shares per ``origin``."""
    total = col("total")
    origin_window = Window.partitionBy("origin")
    median_total = median(when(total > 0, total)).over(origin_window)
    daily_visits = (
        weeks.where(col("first_day") < col("origin"))
        .select(
            "origin", explode(sequence("first_day", date_sub("origin", 1))).alias("day")
        )
        .join(
            hourly_visits.groupBy("day").agg(F.sum("visits").alias("total")),
            "day",
            "left",
        )
        .fillna(0, "total")
        .withColumn("counted", least(total, BUSY_DAY_LIMIT * median_total))
        .withColumn("weight", F.pow(WEEKLY_DECAY, datediff("origin", "day") / 7))
    )
    by_weekday = map_from_entries(collect_list(struct("weekday", "level")))
    daily_levels = (
        daily_visits.groupBy("origin", weekday("day").alias("weekday"))
        .agg(weighted_mean(col("counted"), col("weight")).alias("level"))
        .groupBy("origin")
        .agg(by_weekday.alias("by_weekday"), avg("level").alias("overall"))
    )
    hourly_shares = (
        daily_visits.join(hourly_visits, "day")
        .groupBy("origin", "hour")
        .agg(
            F.sum(col("weight") * col("counted") * col("visits") / total).alias(
                "amount"
            )
        )
        .withColumn("share", try_divide("amount", F.sum("amount").over(origin_window)))
    )
    return daily_levels, hourly_shares
