"""Linear and rank correlation between numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    posexplode,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from reelstats.functions.columns import aggregate_to_rows, record, nan_to_null
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups
from reelstats.workspace import stage


def correlations(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair, over rows with both values.

    Both are null when either column is constant in those rows. Ranks are derived from distinct
    value counts and joined back, so the input rows are never sorted.
    """
    col_indices = range(len(col_names))
    numeric_values = df.select(
        *(
            nan_to_null(df, name).cast("double").alias(f"x{i}")
            for i, name in enumerate(col_names)
        )
    )
    ranks = stage(_mean_ranks(numeric_values))
    for i in col_indices:
        col_ranks = ranks.where(col("slot") == i).select(
            col("value").alias(f"x{i}"), col("ranks").alias(f"ranks{i}")
        )
        numeric_values = join_lookup(numeric_values, col_ranks, [f"x{i}"], "left")
    pair_stats = (
        record(
            column_a=col_names[a],
            column_b=col_names[b],
            pair_count=regr_count(f"x{a}", f"x{b}"),
            pearson=_pearson(col(f"x{a}"), col(f"x{b}")),
            spearman=_pearson(col(f"ranks{a}")[b], col(f"ranks{b}")[a]),
        )
        for a, b in combinations(col_indices, 2)
    )
    return aggregate_to_rows(numeric_values, pair_stats)


def _mean_ranks(df: DataFrame) -> DataFrame:
    """Compute mean ranks per column index (``slot``) and ``value``.

    ``ranks[i]`` is the value's mean rank among the rows where column ``i`` is also non-null.
    """
    weight_cols = [f"beside_{name}" for name in df.columns]
    counts = (
        df.select("*", posexplode(array(*df.columns)).alias("slot", "value"))
        .where(col("value").isNotNull())
        .groupBy("slot", "value")
        .agg(
            *(
                count(name).alias(weight)
                for name, weight in zip(df.columns, weight_cols)
            )
        )
    )
    ranks = array(
        *(col(f"{weight}_before") + (col(weight) + 1) / 2 for weight in weight_cols)
    )
    totals = OrderedGroups.of(counts, ["slot"], "value").with_totals(*weight_cols).rows
    return totals.select("slot", "value", ranks.alias("ranks"))


def _pearson(a: Column, b: Column) -> Column:
    """Compute the Pearson correlation like ``F.corr``, but return null for a constant column.

    A constant column's variance may not be exactly zero after partial aggregates are merged.
    """

    def is_non_constant(value: Column) -> Column:
        paired = when(a.isNotNull() & b.isNotNull(), value)
        return F.min(paired) < F.max(paired)

    denominator = sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))
    return when(
        is_non_constant(a) & is_non_constant(b), try_divide(regr_sxy(a, b), denominator)
    )
