"""Per-column data drift between each week's deliveries and the stored catalogue.

Both sides are pre-aggregated to value counts. The catalogue's values are never replicated per
week, because the distances only need the values that also occur in that week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    try_divide,
)

from reelstats.functions.columns import (
    aggregate_to_rows,
    explode_structs,
    record,
    nan_to_null,
)
from reelstats.functions.lists import split_distinct
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups
from reelstats.workspace import stage

NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "runtime_minutes")
LIST_COLUMNS = ("genres", "countries")
COMPARED_COLUMNS = NUMERIC_COLUMNS + LIST_COLUMNS

_DRIFT_KEYS = ["week_start", "column_name"]


def compute_weekly_drift(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute missing-value ratios and a distance from 0 to 1 per ``week_start`` and column.

    Numeric columns use the Kolmogorov-Smirnov statistic, and list columns use the total variation
    distance between item frequencies. The distance is null if either side has no values.
    """
    missing_ratios = {
        x: avg(nan_to_null(records, x).isNull().cast("int")) for x in COMPARED_COLUMNS
    }
    weekly_aggs = (
        record(column_name=name, record_count=count("*"), missing_ratio=ratio)
        for name, ratio in missing_ratios.items()
    )
    weekly_stats = records.groupBy("week_start").agg(array(*weekly_aggs).alias("cells"))
    catalog_aggs = (
        record(column_name=name, catalog_missing_ratio=x)
        for name, x in missing_ratios.items()
    )
    distances = _compute_ks_distances(records, catalog).union(
        _compute_total_variation_distances(records, catalog)
    )
    return (
        weekly_stats.select("week_start", inline("cells"))
        .join(aggregate_to_rows(catalog, catalog_aggs), "column_name")
        .join(distances, _DRIFT_KEYS, "left")
    )


def _count_numeric_values(df: DataFrame, *keys: str) -> DataFrame:
    structs = (
        record(column_name=x, value=nan_to_null(df, x).cast("double"))
        for x in NUMERIC_COLUMNS
    )
    values = df.select(*keys, explode_structs(structs)).dropna(subset="value")
    return values.groupBy(*values.columns).count()


def _count_list_items(df: DataFrame, *keys: str) -> DataFrame:
    structs = (
        record(column_name=name, value=split_distinct(name)) for name in LIST_COLUMNS
    )
    values = df.select(*keys, explode_structs(structs)).withColumn(
        "value", explode("value")
    )
    return values.groupBy(*values.columns).count()


def _compute_ks_distances(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per week and numeric column.

    The gap between the two empirical CDFs is largest at or just below one of the week's values.
    """

    def compute_cdf(counts: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        before = col("count_before")
        total = col("count_total")
        cdf_below = try_divide(before, total)
        cdf_at = try_divide(before + col("count"), total)
        cumulative = OrderedGroups.of(counts, keys, "value").with_totals("count").rows
        return cumulative.select(
            *keys, "value", record(below=cdf_below, up_to=cdf_at).alias(output_col)
        )

    weekly_counts = stage(_count_numeric_values(records, "week_start"))
    eval_points = weekly_counts.select("column_name", "value", lit(0))
    baseline = (
        _count_numeric_values(catalog)
        .union(eval_points)
        .groupBy("column_name", "value")
    )
    baseline = compute_cdf(
        baseline.agg(F.sum("count").alias("count")), ["column_name"], "stored"
    )
    gaps = (
        F.abs(col("week")[field] - col("stored")[field]) for field in ("below", "up_to")
    )
    return (
        join_lookup(
            compute_cdf(weekly_counts, _DRIFT_KEYS, "week"),
            baseline,
            ["column_name", "value"],
        )
        .groupBy(*_DRIFT_KEYS)
        .agg(F.max(greatest(*gaps)).alias("distance"))
    )


def _compute_total_variation_distances(
    records: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the total variation distance per week and list column.

    Half the sum of absolute differences in proportions equals the sum of the positive
    differences (week minus catalogue), so only those are summed.
    """

    def normalize(counts: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
        proportion = (col("count") / col("total")).alias(output_col)
        return join_lookup(counts, totals, keys).select(*keys, "value", proportion)

    baseline = stage(_count_list_items(catalog))
    weekly = normalize(
        stage(_count_list_items(records, "week_start")), _DRIFT_KEYS, "week"
    )
    comparable = join_lookup(
        weekly, baseline.select("column_name").distinct(), ["column_name"]
    )
    positive_diff = greatest(col("week") - coalesce("stored", lit(0)), lit(0))
    return (
        join_lookup(
            comparable,
            normalize(baseline, _DRIFT_KEYS[1:], "stored"),
            ["column_name", "value"],
            "left",
        )
        .groupBy(*_DRIFT_KEYS)
        .agg(F.sum(positive_diff).alias("distance"))
    )
