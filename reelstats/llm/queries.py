"""Queries that run each operator over its full input table, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from reelstats.llm import warc
from reelstats.llm.bpe import BytePairTokenizer
from reelstats.llm.decontamination import find_leaks
from reelstats.llm.jaccard_join import JaccardJoin
from reelstats.llm.language_model import score_corpus
from reelstats.llm.quality_classifier import QualityClassifier
from reelstats.llm.quality_rules import apply_quality_rules
from reelstats.llm.secret_scan import SECRET_TYPES, SecretScanner, bootstrap_samples
from reelstats.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from reelstats.llm.toxicity import ToxicityClassifier
from reelstats.workspace import new_folder, ensure_parallelism

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
# The holdout split for each model, as (fold, number of folds).
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's certified rules."""
    return apply_quality_rules(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the classifier without the held-out labels, using a log2 ``n_chars`` bucket as metadata."""
    length_bucket = floor(log2(greatest("n_chars", lit(1))))
    return QualityClassifier.fit(
        docs, labels.where(~in_fold(*QUALITY_HOLDOUT)), [length_bucket]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = _read_documents(spark, data_dir)
    classifier = fit_quality_classifier(docs, LABELS.read(spark, data_dir))
    return _build_predictions(
        docs, in_fold(*QUALITY_HOLDOUT), classifier.score(), MIN_QUALITY
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer.load()
    # Use a generator: a projection would be inlined into the decode expression and evaluated twice.
    ids = explode(array(tokenizer.encode("text"))).alias("ids")
    encoded = _read_documents(spark, data_dir).select("doc_id", ids)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_HOLDOUT)
    classifier = ToxicityClassifier.fit(
        docs, LABELS.read(spark, data_dir).where(~held_out)
    )
    return _build_predictions(docs, held_out, classifier.score(), MIN_TOXICITY)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning pattern match counts, their digest and all spans.

    A pattern's span covers its full match, so an assignment's span starts at the keyword.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    scanner = SecretScanner.fit(bootstrap_samples(docs))
    pattern_kinds = SECRET_TYPES[:-1]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    return docs.select(
        "doc_id", scanner.spans(whole_assignments=True).alias("found")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise each page's record."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(PAGES.read(spark, data_dir), archive_dir)
    entries = warc.read_archives(spark, archive_dir)
    records = entries.where(col("damage").isNull()).select(
        "record_type",
        "record_id",
        "refers_to",
        col("fields")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, similarity and position."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return leaks.drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated trigram model of the corpus."""
    return score_corpus(
        _read_documents(spark, data_dir), in_fold(*LANGUAGE_MODEL_HOLDOUT)
    ).scores


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 0.9 on three-word shingles)."""
    join = JaccardJoin.of(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return join.components().select("doc_id", "n_shingles", "component_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(DOCUMENTS.read(spark, data_dir))


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
