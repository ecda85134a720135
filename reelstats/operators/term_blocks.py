"""Term sets, hash-partitioned into blocks that are each processed by a single task.

A row per movie and term would duplicate and shuffle all term and movie attributes with every row.
Instead, each set stays in one row, and a block receives each of its distinct terms once. The number
of blocks scales with the catalogue while their size stays constant. A set is never split; its size
is bounded by the vocabulary, regardless of how many rows a movie has.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64


def collect_term_sets(movie_terms_df: DataFrame) -> DataFrame:
    """Aggregate ``movie_id, term`` rows into an array of distinct ``terms`` per movie."""
    return movie_terms_df.groupBy("movie_id").agg(collect_set("term").alias("terms"))


def partition_into_blocks(
    term_sets_df: DataFrame, key_col: str, n_blocks: int
) -> DataFrame:
    """Assign a ``block`` by hashing the unique ``key_col``, with one partition per block."""
    block_id = pmod(xxhash64(key_col), n_blocks).cast("int")
    return term_sets_df.withColumn("block", block_id).repartitionById(n_blocks, "block")


def find_shared_terms(term_sets_df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return ``block, term, holders`` for terms with a global document frequency above one.

    Each set adds ``weight`` to the document frequency (``holders``) of its terms.
    """
    exploded_df = term_sets_df.select(
        "block", lit(weight).alias("copies"), explode("terms").alias("term")
    )
    return (
        exploded_df.groupBy("block", "term")
        .agg(F.sum("copies").alias("holders"))
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("term")))
        .where(col("holders") > 1)
    )


def apply_per_block(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``block`` and apply ``func`` to each pair of Arrow tables.

    Each block runs in its own task if both inputs have one partition per block.
    """
    return (
        left_df.groupBy("block")
        .cogroup(right_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def get_shared_term_indices(
    term_sets: pa.Table, shared_terms: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted row indices into ``term_sets`` and ``shared_terms`` for each term match."""
    terms = term_sets["terms"].combine_chunks()
    term_indices = (
        pc.index_in(terms.flatten(), shared_terms["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    pairs = np.sort(
        (terms.value_parent_indices().to_numpy() << 32 | term_indices)[
            term_indices >= 0
        ]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive runs of ``lengths`` rows and pack each as binary."""
    offsets = np.append(0, np.cumsum(lengths)) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpacked(binary_col: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the values of ``binary_col`` and decode them as a flat array of ``dtype``."""
    list_array = pa.ListArray.from_arrays(
        [0, len(binary_col)], binary_col.combine_chunks().cast(pa.binary())
    )
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_buffer(), dtype)
