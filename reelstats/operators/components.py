"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, the edge count never grows, and no adjacency list is collected in a single task.

Each step has the planning and scheduling overhead of several shuffles and broadcasts, even for
few edges. Tasks therefore first merge components in memory within bounded-size partitions, and
the steps only merge components that span partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from reelstats.operators.iteration import iterate_until_converged
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage

_LINKS_PER_LOT = 2**18


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for every non-root node; a root is its component's lowest node."""
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    ).where(col("node") != col("root"))
    staged = stage(oriented_edges)
    n_partitions = max(math.ceil(staged.count() / _LINKS_PER_LOT), 1)
    stars = stage(
        staged.repartition(n_partitions).mapInArrow(_link_to_local_roots, staged.schema)
    )
    if n_partitions > 1:
        stars = iterate_until_converged(
            stars, lambda df: _small_star(_large_star(df)), col("moved")
        )
    return stars.select("node", "root")


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the lowest node reachable within this partition."""
    if partition_batches := list(batches):
        src, dst = pa.Table.from_batches(partition_batches).columns
        nodes = pa.chunked_array(src.chunks + dst.chunks).unique().sort()
        edge_index = np.stack(
            [pc.index_in(endpoint, nodes).to_numpy() for endpoint in (src, dst)]
        )
        roots = _find_roots(edge_index, len(nodes))
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
        )


def _find_roots(edge_index: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the root of each zero-indexed node. Each column of ``edge_index`` is one edge."""
    roots = np.arange(n_nodes, dtype=edge_index.dtype)
    while edge_index.size:
        np.minimum.at(roots, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edge_index = roots[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it is lower."""
    next_roots = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, next_roots, ["root"], "left").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the lowest of those neighbours."""
    needs_relink = col("root") != col("lowest")
    return (
        join_lookup(edges, _min_neighbours(edges), ["node"])
        .select(
            when(needs_relink, col("root")).otherwise(col("node")).alias("node"),
            col("lowest").alias("root"),
            (col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )
