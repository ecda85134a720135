"""Convert raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Empty input produces empty output; see each operator for how it handles
nulls and duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from reelstats.llm.bpe import BytePairTokenizer
from reelstats.llm.decontamination import drop_contaminated_docs
from reelstats.llm.jaccard_join import drop_near_duplicates
from reelstats.llm.queries import MIN_QUALITY, fit_quality_classifier
from reelstats.llm.secret_scan import SecretScanner, bootstrap_samples
from reelstats.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from reelstats.session import build_session
from reelstats.workspace import RollingStage, release_staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if there are no labels."""
    classifier = fit_quality_classifier(docs, LABELS.read(spark, sf_dir))
    return docs.where(classifier.score() >= MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated_docs(docs, BENCHMARK.read(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed."""
    redacted_text = SecretScanner.fit(bootstrap_samples(docs)).redact()
    redacted_df = docs.select(struct("*").alias("row"), redacted_text.alias("text"))
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per document; null text has no tokens."""
    encoded_df = docs.select(
        "doc_id", BytePairTokenizer.load().encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    staging = RollingStage()
    for _, stage in STAGES:
        docs = staging.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        release_staged(spark)


if __name__ == "__main__":
    main()
