"""Exact percentiles of numeric columns, computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, when

from reelstats.functions.columns import aggregate_to_rows, record, nan_to_null
from reelstats.functions.numbers import sum_or_zero
from reelstats.operators.ordered import OrderedGroups


def compute_quantiles(
    df: DataFrame,
    col_names: Sequence[str],
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Return the nearest-rank percentiles of each column, one row per column and percent.

    Value counts are partially aggregated in each task, then range-partitioned and sorted. This
    keeps the scan fully parallel and spreads the values evenly across tasks.
    """
    values = array(*(nan_to_null(df, name).cast("double") for name in col_names))
    counts_df = df.select(posexplode(values).alias("slot", "value")).dropna()
    counts_df = counts_df.groupBy("slot", "value").count()
    cumulative_df = (
        OrderedGroups.of(counts_df, ["slot"], "value").with_totals("count").rows
    )
    scaled_rank = 100 * (col("count_before") + col("count"))
    total = col("count_total")
    summaries = []
    for col_index, name in enumerate(col_names):
        in_column = col("slot") == col_index
        quantiles = (
            F.min(when(in_column & (scaled_rank >= pct * total), col("value")))
            for pct in percents
        )
        count = sum_or_zero(when(in_column, col("count")))
        summaries.append(
            record(column_name=name, value_count=count, values=array(*quantiles))
        )
    return (
        aggregate_to_rows(cumulative_df, summaries)
        .select("*", posexplode(lit(list(percents))).alias("position", "pct"))
        .select(
            "column_name",
            "pct",
            "value_count",
            get("values", "position").alias("value"),
        )
    )
