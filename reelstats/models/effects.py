"""Estimate separate year and director effects on film scores.

A score is modelled as the global mean plus an effect for its ``directors`` value plus an effect for
its year, fitted by least squares with a ridge penalty on all effects.
"""

from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    lit,
)

from reelstats.functions.columns import array_literal, explode_structs, record
from reelstats.models.matrices import sum_of_matrices
from reelstats.operators.fixed_point import solve_fixed_point
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage

MAX_DENSE_YEARS = 512


def director_year_effects(
    rated: DataFrame, penalty: float = 5.0, max_dense_years: int = MAX_DENSE_YEARS
) -> DataFrame:
    """Return the mean score adjusted by the effect of each year and each ``directors`` value.

    With at most ``max_dense_years`` distinct years, the director effects are eliminated in one
    distributed pass, leaving a small system for the years that is solved exactly. With more years,
    all effects are computed by distributed fixed-point iteration.
    """
    cells = stage(
        rated.where(col("year").isNotNull() & (col("directors") != ""))
        .groupBy("directors", "year")
        .agg(count("*").alias("row_count"), F.sum("rating_score").alias("score_sum"))
    )
    mean = cells.agg(F.sum("score_sum") / F.sum("row_count")).first()[0] or 0.0
    cells = cells.withColumn("surplus", col("score_sum") - mean * col("row_count"))
    years = (
        cells.groupBy("year").agg(*_totals()).orderBy("year").take(max_dense_years + 1)
    )
    if 0 < len(years) <= max_dense_years:
        effects = _solve_effects_by_elimination(cells, years, penalty)
    else:
        effects = _solve_effects_iteratively(cells, penalty)
    return effects.select(
        "factor",
        "factor_value",
        "row_count",
        (mean + col("effect")).alias("adjusted_score"),
    )


def _totals() -> list[Column]:
    return [F.sum("row_count").alias("row_count"), F.sum("surplus").alias("surplus")]


def _solve_effects_by_elimination(
    cells: DataFrame, years: list[Row], penalty: float
) -> DataFrame:
    year_idx = (
        array_position(array_literal([row.year for row in years], "int"), col("year"))
        - 1
    )
    # Each director has at most one entry per year, so collect_list is bounded by the year count.
    careers = cells.groupBy("directors").agg(
        *_totals(),
        collect_list(record(slot=year_idx, rows=col("row_count"))).alias("career")
    )
    system = np.column_stack(
        [
            np.diag([row.row_count + penalty for row in years]),
            [row.surplus for row in years],
        ]
    )
    compute_correction = partial(
        _compute_schur_correction, year_count=len(years), penalty=penalty
    )
    system -= sum_of_matrices(
        careers.drop("directors"), compute_correction, system.shape
    )
    year_effects = array_literal(
        np.linalg.solve(system[:, :-1], system[:, -1]).tolist(), "double"
    )

    year_contribution = aggregate(
        "career",
        lit(0.0),
        lambda acc, cell: acc + cell["rows"] * year_effects[cell["slot"]],
    )
    director_effects_df = careers.select(
        lit("directors").alias("factor"),
        col("directors").alias("factor_value"),
        "row_count",
        ((col("surplus") - year_contribution) / (col("row_count") + penalty)).alias(
            "effect"
        ),
    )
    year_effects_df = (
        cells.groupBy("year")
        .agg(*_totals())
        .select(
            lit("year"), col("year").cast("string"), "row_count", year_effects[year_idx]
        )
    )
    return director_effects_df.union(year_effects_df)


def _compute_schur_correction(
    careers: pa.RecordBatch, year_count: int, penalty: float
) -> np.ndarray:
    """Return the Schur complement correction for these directors, including the right-hand side."""
    cells = careers["career"].flatten()
    counts = np.zeros((careers.num_rows, year_count))
    counts[careers["career"].value_parent_indices(), cells.field("slot")] = cells.field(
        "rows"
    )
    weights = counts.T / (careers["row_count"].to_numpy() + penalty)
    return weights @ np.column_stack([counts, careers["surplus"].to_numpy()])


def _solve_effects_iteratively(cells: DataFrame, penalty: float) -> DataFrame:
    director = record(factor="directors", factor_value=col("directors"))
    year = record(factor="year", factor_value=col("year").cast("string"))
    edge_pair = [record(node=director, source=year), record(node=year, source=director)]
    edges = cells.select("row_count", "surplus", explode_structs(edge_pair))
    nodes = stage(edges.groupBy("node").agg(*_totals()))
    weight = col("row_count") + penalty
    coefficients = join_lookup(
        edges, nodes.select("node", weight.alias("weight")), ["node"]
    ).select("node", "source", (-col("row_count") / col("weight")).alias("share"))
    # The maximum row sum of the two-step matrix (year -> director -> year) bounds the eigenvalues.
    source_sums = nodes.select(
        col("node").alias("source"), (1 - penalty / weight).alias("kept")
    )
    two_step_sums = (
        join_lookup(
            coefficients.where(col("node.factor") == "year"), source_sums, ["source"]
        )
        .groupBy("node")
        .agg(F.sum(F.abs("share") * col("kept")).alias("row_sum"))
    )
    contraction = sqrt(two_step_sums.agg(F.max("row_sum")).first()[0] or 0.0)
    solution = solve_fixed_point(
        coefficients, nodes.withColumn("constant", col("surplus") / weight), contraction
    )
    return solution.select("node.*", "row_count", col("value").alias("effect"))
