"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.sources.tables import MOVIES

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(rows, table):
    """Build an Arrow table from dicts using the schema of ``table``; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, rows, table=MOVIES):
    """Build a DataFrame from dicts using the schema of ``table``; missing columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, table), table.schema)


def read_stored_rows(data_dir, table):
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def filter_rated(movies):
    """Return the movie dicts whose ``rating_score`` is neither null nor NaN."""
    non_null_rows = (row for row in movies if row.get("rating_score") is not None)
    return [row for row in non_null_rows if not math.isnan(row["rating_score"])]


def listed(delimited):
    """Return the distinct non-empty values in a slash-delimited string."""
    return set((delimited or "").split("/")) - {""}


def scores_by_genre(movies):
    """Group the scores of rated movies by genre."""
    scores = defaultdict(list)
    for row in filter_rated(movies):
        for genre in listed(row["genres"]):
            scores[genre].append(row["rating_score"])
    return scores


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle data file the local session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written since the local session started."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def _sort_key(row):
    def value_key(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (1 if value is None else 2, 0)
        return (0, round(value, 7) if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def assert_rows(actual, expected, ordered=False):
    """Assert that rows match, with a 1e-9 float tolerance. Either side may be a DataFrame."""
    sides = [
        [tuple(row) for row in (side.collect() if hasattr(side, "collect") else side)]
        for side in (actual, expected)
    ]
    actual, expected = (
        sides if ordered else (sorted(side, key=_sort_key) for side in sides)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            (
                pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(
            approx_values
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Run DuckDB SQL over ``data_dir`` and return (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                conn.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        result = conn.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that a DataFrame's columns, types and rows match the DuckDB result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows(df, expected_rows, ordered)
