"""Data-quality metrics for visit counts: failed requests and late-arriving log records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from reelstats.operators.visits import VISIT_PATH, minutes_interval, filter_visits

# Routes served by the web service.
ROUTES = ("/", VISIT_PATH, "/api/health", "/api/ping")
OTHER_ROUTE = "other"

_DELAY_MINUTES = {"minute": 1, "hour": 60, "day": 24 * 60}


def compute_route_health(
    requests_df: DataFrame, routes: Sequence[str] = ROUTES
) -> DataFrame:
    """Return request, 4xx and 5xx counts and the 5xx error rate per day and route.

    Redelivered log records are deduplicated. Unknown and null paths are grouped into one route to
    bound cardinality. The rate covers only requests with a status and is null if there are none.
    """
    path = col("url_path")
    status = col("http_status")
    normalized_df = requests_df.select(
        "request_id",
        col("requested_at").cast("date").alias("request_day"),
        when(path.isin(*routes), path).otherwise(OTHER_ROUTE).alias("route"),
        status,
    )
    server_errors = count_if(status.between(500, 599))
    return (
        normalized_df.distinct()
        .groupBy("request_day", "route")
        .agg(
            count("*").alias("requests"),
            count_if(status.between(400, 499)).alias("client_errors"),
            server_errors.alias("server_errors"),
            try_divide(server_errors, count(status)).alias("server_error_share"),
        )
    )


def compute_visit_delays(requests_df: DataFrame) -> DataFrame:
    """Count visits per day and how many arrived more than a minute, an hour and a day late.

    ``complete_at`` is the arrival time of the day's last record, when its counts stopped changing.
    Redelivered records are not deduplicated, consistent with the visit counter.
    """
    requested_at = col("requested_at")
    received_at = col("received_at")
    late_counts = (
        count_if(received_at > requested_at + minutes_interval(minutes)).alias(
            f"late_over_{unit}"
        )
        for unit, minutes in _DELAY_MINUTES.items()
    )
    return (
        filter_visits(requests_df)
        .groupBy(requested_at.cast("date").alias("visit_day"))
        .agg(
            count("*").alias("visits"),
            *late_counts,
            F.max(received_at).alias("complete_at"),
        )
    )
