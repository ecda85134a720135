"""Queries over delivered CSV files.

The ``csv_load`` and ``csv_scan`` queries restore files from their archive table and then read
them from disk. The other queries pass the archive directly to the same readers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from reelstats.functions.numbers import parse_number
from reelstats.jobs.analysis import analyse_export, union_analyses
from reelstats.jobs.clean_export import export_clean_catalog
from reelstats.jobs.decade_table import build_decade_table
from reelstats.jobs.drift import write_drift_report
from reelstats.jobs.full_report import write_full_report
from reelstats.jobs.quarantine import validate_deliveries
from reelstats.jobs.word_count import write_top_words
from reelstats.operators import cleaning, duplicates, genres, profiling, validation
from reelstats.sources import csv_files
from reelstats.sources.archive import restore_deliveries, restore_listings
from reelstats.sources.tables import MAIN_COLUMNS, MOVIE_FILES, MOVIE_LINES, MOVIES
from reelstats.workspace import new_folder, staged


def _restore_deliveries_to_folder(spark: SparkSession, data_dir: str) -> str:
    return restore_deliveries(
        MOVIE_FILES.read(spark, data_dir), new_folder(spark, "deliveries")
    )


def csv_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in the catalogue schema; missing markers and invalid numbers become null."""
    return csv_files.read_csv(
        spark, _restore_deliveries_to_folder(spark, data_dir), MOVIES.schema
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered column from all of its values."""
    raw_df = csv_files.read_csv_text(
        spark, _restore_deliveries_to_folder(spark, data_dir)
    )
    return profiling.infer_column_types(raw_df)


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the single-line listing records, keeping every field as a raw string."""
    listings_dir = restore_listings(
        MOVIE_LINES.read(spark, data_dir), new_folder(spark, "listings")
    )
    return csv_files.read_listings(spark, listings_dir, MAIN_COLUMNS)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalogue through CSV; only NaN and empty strings change, becoming null."""
    export_dir = new_folder(spark, "export")
    csv_files.write_csv(MOVIES.read(spark, data_dir), export_dir)
    return csv_files.read_export(spark, export_dir, MOVIES.schema)


def csv_validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's accepted records and its quarantined records by rejection reason."""
    source_path = MOVIE_FILES.path(data_dir)
    outputs = validate_deliveries(spark, source_path, new_folder(spark, "validated"))
    return outputs["files"].drop("file_path")


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values, such as '1,234', that fail numeric parsing and load as null."""
    raw_df = csv_files.read_csv_text(spark, MOVIE_FILES.path(data_dir))
    return validation.count_unparseable_numbers(raw_df, MOVIES.schema)


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier one under a new ID, inflating downstream counts."""
    return duplicates.find_duplicate_deliveries(MOVIE_FILES.read(spark, data_dir))


def csv_to_decade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries to a table partitioned by decade and return its control totals."""
    source_path = MOVIE_FILES.path(data_dir)
    return build_decade_table(spark, source_path, new_folder(spark, "decades"))[
        "totals"
    ]


def genre_stats_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre statistics for rated delivery records, including the unknown genre."""
    records_df = csv_files.read_csv(spark, MOVIE_FILES.path(data_dir), MOVIES.schema)
    return genres.genre_stats(
        cleaning.label_unknown_genres(cleaning.rated(records_df)), exclude=()
    )


def genre_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre statistics for raw deliveries, keeping unrated records and the 'NA' genre."""
    raw_df = csv_files.read_csv_text(spark, MOVIE_FILES.path(data_dir))
    score = parse_number(col("rating_score"), DoubleType())
    return genres.genre_stats(raw_df.withColumn("rating_score", score), exclude=())


def clean_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the deliveries and read back its CSV export."""
    source_path = MOVIE_FILES.path(data_dir)
    return export_clean_catalog(spark, source_path, new_folder(spark, "cleaned"))[
        "catalog"
    ]


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned deliveries, analyse the export and union the four results."""
    export_dir = new_folder(spark, "export")
    with staged(
        csv_files.read_csv(spark, MOVIE_FILES.path(data_dir), MOVIES.schema)
    ) as raw_df:
        csv_files.write_csv(cleaning.clean(raw_df), export_dir)
    return union_analyses(
        analyse_export(spark, export_dir, new_folder(spark, "analyses"))
    )


def full_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the deliveries and return the stored report."""
    source_path = MOVIE_FILES.path(data_dir)
    return write_full_report(spark, source_path, new_folder(spark, "report"))["report"]


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job on the deliveries and return the stored top ten words."""
    source_path = MOVIE_FILES.path(data_dir)
    return write_top_words(spark, source_path, new_folder(spark, "words"))["top_words"]


def delivery_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each week's deliveries for drift against the catalogue and return the report."""
    input_paths = MOVIE_FILES.path(data_dir), MOVIES.path(data_dir)
    return write_drift_report(spark, *input_paths, new_folder(spark, "drift"))["drift"]
