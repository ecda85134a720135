"""Write each of a job's named results to its own Parquet folder."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def store(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` and return a DataFrame that reads the written files."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def store_all(results: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Overwrite ``<output>/<name>`` for each result and return DataFrames that read them back."""
    spark = next(iter(results.values())).sparkSession
    writes = [partial(store, df, f"{output}/{name}") for name, df in results.items()]
    return dict(zip(results, run_concurrently(spark, writes)))
