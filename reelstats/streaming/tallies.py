"""Exact deduplication for streams with unbounded lateness."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Spark's state store tracks seen rows and is queried only for those in the current micro-batch.
    The shuffle sends all duplicates of a row to one task, so each task first deduplicates locally.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
