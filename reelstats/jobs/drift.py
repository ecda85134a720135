"""Detect data drift between weekly deliveries and the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.functions.periods import week_of
from reelstats.operators.drift import COMPARED_COLUMNS, compute_weekly_drift
from reelstats.sources.csv_files import (
    MISSING_MARKERS,
    read_fields,
    extract_text_columns,
    build_column_casts,
)
from reelstats.sources.results import store_all
from reelstats.sources.tables import MOVIES
from reelstats.workspace import staged


def write_drift_report(
    spark: SparkSession, source: str, catalog: str, output: str
) -> dict[str, DataFrame]:
    """Compare each week's CSV deliveries with the Parquet catalogue; overwrite ``<output>/drift``.

    Archived deliveries are assigned to a week by ``delivered_at``, and plain files by their
    modification time.
    """
    column_names = MOVIES.schema.names
    week_start = week_of(col("delivered_at")).alias("week_start")
    typed_df = (
        read_fields(spark, source, column_names)
        .select(week_start, *extract_text_columns(column_names, MISSING_MARKERS))
        .withColumns(build_column_casts(MOVIES.schema))
    )
    with staged(typed_df.select("week_start", *COMPARED_COLUMNS)) as staged_df:
        return store_all(
            {
                "drift": compute_weekly_drift(
                    staged_df, MOVIES.read_path(spark, catalog)
                )
            },
            output,
        )
