"""Profile, clean and analyse raw CSV files in a single report job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from reelstats.functions.columns import explode_structs, record, string_columns
from reelstats.jobs.analysis import run_standard_analyses
from reelstats.jobs.clean_export import quality_profile
from reelstats.operators.cleaning import clean
from reelstats.sources.csv_files import read_csv
from reelstats.sources.folders import is_complete, mark_complete
from reelstats.sources.results import store, store_all
from reelstats.sources.tables import MAIN_COLUMNS, MOVIES, create_empty_df
from reelstats.workspace import staged

REPORT_SCHEMA = (
    StructType()
    .add("section", "string")
    .add("item", "string")
    .add("place", "integer")
    .add("tally", "long")
    .add("figure", "double")
)


def write_full_report(
    spark: SparkSession, source: str, output: str, top: int = 10
) -> dict[str, DataFrame]:
    """Write each section to ``<output>/<section>`` and the combined metrics to ``<output>/report``.

    The report's completion marker is written last, so its presence means all sections are
    complete. Strings such as 'NA' are treated as values, not nulls.
    """
    report_path = f"{output}/report"
    raw_df = read_csv(spark, source, MOVIES.schema, markers=())
    if is_complete(spark, report_path):
        # Clear the previous report and its marker before overwriting the sections they describe.
        store(create_empty_df(spark, REPORT_SCHEMA), report_path)
    with staged(_blank_unused_text(raw_df)) as staged_df:
        sections = store_all(
            quality_profile(staged_df) | run_standard_analyses(clean(staged_df), top),
            output,
        )
    report_df = store(_build_report_rows(sections), report_path)
    mark_complete(spark, report_path)
    return {**sections, "report": report_df}


def _blank_unused_text(raw_df: DataFrame) -> DataFrame:
    """Blank non-null strings in columns used only for null counts; they dominate the data size."""
    unused_columns = [
        name for name in string_columns(raw_df) if name not in MAIN_COLUMNS
    ]
    return raw_df.withColumns(
        {name: when(col(name).isNotNull(), "") for name in unused_columns}
    )


def _build_report_row(
    section: str,
    item: Column | str,
    place: Column | int = 0,
    tally: Column | None = None,
    figure: Column | None = None,
) -> Column:
    row = record(section=section, item=item, place=place, tally=tally, figure=figure)
    return row.cast(REPORT_SCHEMA)


def _build_report_rows(sections: Mapping[str, DataFrame]) -> DataFrame:
    column_name = col("column_name")
    score = col("rating_score")
    group_stats = {"tally": col("movie_count"), "figure": col("avg_rating")}
    structs_by_section = {
        "missing": [
            _build_report_row(
                "missing",
                column_name,
                tally=col("missing_count"),
                figure=col("missing_ratio"),
            )
        ],
        "cleaning": [
            _build_report_row("cleaning", step, tally=col(f"rows_{step}"))
            for step in ("before", "after", "removed")
        ],
        "numeric_summary": [
            _build_report_row(
                statistic, column_name, tally=col("value_count"), figure=col(statistic)
            )
            for statistic in ("mean", "stddev", "min", "max")
        ],
        "genre_stats": [
            _build_report_row("genre_stats", col("genre_list"), **group_stats)
        ],
        "year_trend": [_build_report_row("year_trend", col("year"), **group_stats)],
        "top_rated": [
            _build_report_row(
                "top_rated", col("title"), col("place"), col("rating_count"), score
            )
        ],
        "top_per_genre": [
            _build_report_row(
                "top_per_genre", col("genre_single"), col("rank_in_genre"), figure=score
            )
        ],
    }
    section_dfs = (
        sections[section].select(explode_structs(structs))
        for section, structs in structs_by_section.items()
    )
    return reduce(DataFrame.union, section_dfs)
