"""Batch queries over the request log of the visit counter."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import retention, sketches, traffic, visits
from reelstats.sources.tables import WEB_REQUESTS


def visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the running visit count, both overall and per client."""
    return visits.add_visit_numbers(WEB_REQUESTS.read(spark, data_dir))


def approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per day and estimate daily, weekly and cumulative distinct visitors."""
    return sketches.approx_visitors(WEB_REQUESTS.read(spark, data_dir))


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and HTTP errors per day and route, to show when the counter was unreliable."""
    return traffic.compute_route_health(WEB_REQUESTS.read(spark, data_dir))


def visit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving visits per day, to help decide when streaming results are final."""
    return traffic.compute_visit_delays(WEB_REQUESTS.read(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by week of first visit."""
    return retention.compute_visitor_retention(WEB_REQUESTS.read(spark, data_dir))
