"""Table schemas for a text corpus, with helpers for join keys and fold assignment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelstats.sources.tables import Table


def _define_table(name: str, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


DOCUMENTS = _define_table(
    "documents",
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS = _define_table(
    "labels", doc_id=LongType(), quality=IntegerType(), toxic=IntegerType()
)
BENCHMARK = _define_table("benchmark", item_id=LongType(), text=StringType())
PAGES = _define_table("pages", page_id=LongType(), url=StringType(), html=StringType())
CONVERSATIONS = _define_table(
    "conversations",
    conv_id=LongType(),
    turn=LongType(),
    role=StringType(),
    text=StringType(),
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Return a non-null document join key that distinguishes texts with the same id."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))
