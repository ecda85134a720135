"""Aggregate a DataFrame of any size into a small, fixed-size matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_of_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the sum of ``batch_to_matrix(batch)`` over all batches of ``df``.

    Each task sums its own batches, and the partial sums are added element-wise after a shuffle, so
    only the final matrix is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_to_matrix, batches), np.zeros(shape))
        positions = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"position": positions, "amount": partial_sum.flat[positions]}
        )

    entries = (
        df.mapInArrow(sum_partition, "position bigint, amount double")
        .groupBy("position")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix.flat[entries["position"].to_numpy()] = entries["amount"].to_numpy()
    return matrix
