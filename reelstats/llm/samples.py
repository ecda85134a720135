"""Label validation and bounded sampling of classifier training data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from reelstats.llm.tables import null_to_empty


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per document, dropping null, unknown and conflicting labels."""
    return (
        labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .where(col("label") == col("highest"))
        .select("doc_id", "label")
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``doc_id``, independent of partitioning."""
    sample_key = xxhash64("doc_id")
    # Prefiltering keeps the final merge small regardless of the number of partitions.
    prefiltered = df.where(pmod(sample_key, lit(max(df.count(), 1))) < 2 * limit + 64)
    return prefiltered.orderBy(sample_key).limit(limit)


def collect_training_table(
    docs: DataFrame, sampled_labels: DataFrame, max_bytes: int, *extra_cols: Column
) -> pa.Table:
    """Collect the result of :func:`sample_training_rows` to the driver as an Arrow table."""
    return sample_training_rows(docs, sampled_labels, max_bytes, *extra_cols).toArrow()


def sample_training_rows(
    docs: DataFrame, sampled_labels: DataFrame, max_bytes: int, *extra_cols: Column
) -> DataFrame:
    """Return ``label``, ``text`` and ``extra_cols`` for a :func:`bounded_sample` of labels.

    Texts are deduplicated by id and taken untruncated, in random order, while their cumulative
    size fits in ``max_bytes``. Any text larger than a quarter of that budget is excluded. The
    result has a single partition.
    """
    example = struct(null_to_empty("text").alias("text"), *extra_cols)
    cumulative_window = Window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    examples = (
        docs.select("doc_id", example.alias("example"))
        .join(broadcast(sampled_labels), "doc_id")
        .where(octet_length("example.text") <= max_bytes // 4)
        .groupBy(xxhash64("doc_id", "label").alias("draw"), "label")
        .agg(F.min("example").alias("example"))
        .withColumn(
            "spent", F.sum(octet_length("example.text")).over(cumulative_window)
        )
        .where(col("spent") <= max_bytes)
    )
    return examples.select("label", "example.*")
