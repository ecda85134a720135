"""Queries that clean the catalogue and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from reelstats.functions.columns import replace_nan_with_null
from reelstats.jobs.quarantine import quarantine_impossible_rows
from reelstats.operators import cleaning, duplicates
from reelstats.sources.tables import MOVIES
from reelstats.workspace import new_folder


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first cleaning step: drop unrated rows."""
    return cleaning.rated(MOVIES.read(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second cleaning step: impute missing years with the mode."""
    return cleaning.impute_mode(
        replace_nan_with_null(MOVIES.read(spark, data_dir)), "year"
    )


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third cleaning step: fill missing genres with the unknown label."""
    return cleaning.label_unknown_genres(
        replace_nan_with_null(MOVIES.read(spark, data_dir))
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalogue."""
    return cleaning.clean(MOVIES.read(spark, data_dir))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning drops and which values it imputes."""
    return cleaning.audit_cleaning(MOVIES.read(spark, data_dir))


def cleaning_effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's row count and mean score before and after cleaning."""
    return cleaning.cleaning_effect_by_year(MOVIES.read(spark, data_dir))


def impute_year_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years in rated rows from other movies by the same directors."""
    imputed_df = cleaning.impute_year_by_director(
        cleaning.rated(MOVIES.read(spark, data_dir))
    )
    return imputed_df.select("movie_id", "year", "year_source")


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid scores, votes or years, and return one row per violation."""
    outputs = quarantine_impossible_rows(
        MOVIES.read(spark, data_dir), new_folder(spark, "checked")
    )
    return outputs["quarantine"].select("movie_id", inline("violations"))


def one_row_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue by ``movie_id``, keeping the row with the most votes."""
    return duplicates.deduplicate_movies(MOVIES.read(spark, data_dir))


def same_film_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that refer to the same movie using transitive title matches."""
    return duplicates.cluster_duplicate_movies(MOVIES.read(spark, data_dir))
