"""Produce a data quality profile and a cleaned CSV export from raw CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import profiling
from reelstats.operators.cleaning import clean, audit_cleaning
from reelstats.sources.csv_files import read_csv, read_export, write_csv
from reelstats.sources.results import run_concurrently, store_all
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES
from reelstats.workspace import staged


def quality_profile(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Profile the raw data, audit the cleaning step and summarise the cleaned numeric columns."""
    return {
        "schema": profiling.describe_schema(raw_df),
        "preview": profiling.preview(raw_df, MAIN_COLUMNS),
        "missing": profiling.profile_missing_values(raw_df),
        "cleaning": audit_cleaning(raw_df),
        "numeric_summary": profiling.numeric_summary(clean(raw_df)),
    }


def export_clean_catalog(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Profile and clean the CSV files under ``source``, overwriting existing output.

    Writes the cleaned catalogue to ``<output>/catalog`` as CSV and each profile table to a sibling
    directory, then returns the written tables. The source files are parsed only once.
    """
    catalog_path = f"{output}/catalog"
    with staged(read_csv(spark, source, MOVIES.schema)) as raw_df:
        profile, _ = run_concurrently(
            spark,
            [
                partial(store_all, quality_profile(raw_df), output),
                partial(write_csv, clean(raw_df), catalog_path),
            ],
        )
    return {**profile, "catalog": read_export(spark, catalog_path, raw_df.schema)}
