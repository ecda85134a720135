"""A join-based iterative solver for large sparse linear systems of the form x = constant + A x."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    nanvl,
    when,
)

from reelstats.operators.iteration import iterate_until_converged
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage


def solve_fixed_point(
    edges: DataFrame,
    constants: DataFrame,
    contraction: float,
    first_guess: float = 0.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Solve x = constant + A x and return ``constants`` with each node's solution in ``value``.

    ``edges`` holds the entries of A as ``node, source, share``; ``constants`` has ``node, constant``.
    The eigenvalues of A must be real and at most ``contraction`` < 1 in magnitude. Chebyshev
    acceleration then converges much faster than plain fixed-point iteration, with no global
    aggregation between steps. Iteration stops when every relative or absolute residual is within
    ``tolerance``.
    """
    nodes = stage(constants.withColumn("number", monotonically_increasing_id()))
    for endpoint in ("node", "source"):
        node_ids = nodes.select(col("node").alias(endpoint), "number")
        edges = (
            join_lookup(edges, node_ids, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    # Self-loops carry each node's own state through the same aggregation as its neighbours' values.
    self_loops = nodes.select("number", "number", "constant").toDF(
        "node", "source", "constant"
    )
    equations = stage(edges.unionByName(self_loops, allowMissingColumns=True))

    value, previous, target, relaxation = map(
        col, ("value", "earlier", "target", "boost")
    )
    agg_exprs = [F.sum(coalesce("constant", col("share") * value)).alias("target")] + [
        F.sum(when(col("constant").isNotNull(), col(name))).alias(name)
        for name in ("value", "earlier", "boost")
    ]
    # The relaxation factor starts at 1, then follows this recurrence from 2 (Golub and Varga, 1961).
    next_relaxation = 1 / (1 - contraction**2 / 4 * coalesce(relaxation, lit(2.0)))
    residual = F.abs(target - value) / greatest(F.abs(target), lit(1.0))
    next_state_cols = [
        col("node").alias("source"),
        coalesce(previous + relaxation * (target - previous), target).alias("value"),
        value.alias("earlier"),
        next_relaxation.alias("boost"),
        nanvl(residual, lit(0.0)).alias("error"),
    ]

    def step(state: DataFrame) -> DataFrame:
        return (
            join_lookup(equations, state, ["source"])
            .groupBy("node")
            .agg(*agg_exprs)
            .select(*next_state_cols)
        )

    null_double = lit(None).cast("double")
    initial_state = self_loops.select("source").withColumns(
        {"value": lit(first_guess), "earlier": null_double, "boost": null_double}
    )
    solution = iterate_until_converged(
        initial_state, step, col("error") > tolerance, steps_per_check=6
    )
    return nodes.join(solution, col("number") == col("source")).select(
        *constants.columns, value
    )
