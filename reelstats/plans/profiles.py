"""Column profiling and data quality queries for the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import (
    correlation,
    duplicates,
    profiling,
    quantiles,
    scores,
    sketches,
)
from reelstats.operators.cleaning import clean, rated
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES
from reelstats.workspace import ensure_parallelism

MEASURES = ("year", "rating_score", "rating_count", "runtime_minutes")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the five raw rows with the lowest IDs."""
    return profiling.preview(MOVIES.read(spark, data_dir), MAIN_COLUMNS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value statistics of each raw column."""
    return profiling.profile_missing_values(MOVIES.read(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of missing columns."""
    return profiling.count_missing_patterns(MOVIES.read(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for the cleaned numeric columns."""
    return profiling.numeric_summary(clean(MOVIES.read(spark, data_dir)))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated movies per year, most frequent first. Cleaning imputes the top non-null year."""
    return profiling.value_counts(rated(MOVIES.read(spark, data_dir)), "year")


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count and mode of every column except ``movie_id``."""
    return profiling.compute_column_modes(
        ensure_parallelism(MOVIES.read(spark, data_dir).drop("movie_id"))
    )


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile text columns for length and for empty, blank, padded and multiline values."""
    return profiling.profile_text_columns(MOVIES.read(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between year, score, vote count and runtime."""
    return correlation.correlations(MOVIES.read(spark, data_dir), MEASURES)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and whether their rows are identical or conflicting."""
    return duplicates.audit_duplicate_ids(MOVIES.read(spark, data_dir))


def score_vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per vote-count bucket, to help evaluate ranking thresholds."""
    return scores.compute_score_vote_histogram(MOVIES.read(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column without shuffling its values."""
    return sketches.approx_distinct_profile(MOVIES.read(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of year, score, vote count and runtime."""
    quantiles_df = quantiles.compute_quantiles(MOVIES.read(spark, data_dir), MEASURES)
    return quantiles_df.withColumnRenamed("value", "approx_value")
