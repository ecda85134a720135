"""Jobs that write valid records and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reelstats.operators import validation
from reelstats.sources.csv_records import read_records
from reelstats.sources.results import store, store_all
from reelstats.sources.tables import MOVIES
from reelstats.workspace import staged


def validate_deliveries(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Validate each CSV record's field count, numbers and id; write three tables to ``output``.

    ``quarantine`` contains invalid records with their source file, raw text and rejection reason,
    ``accepted`` contains valid records cast to the schema, and ``files`` contains each file's
    record counts by validation status.
    """
    validated_df = validation.validate_records(
        read_records(spark, source), MOVIES.schema, "movie_id"
    )
    is_accepted = col("verdict") == validation.ACCEPTED
    reason = col("verdict").alias("reason")
    with staged(validated_df) as staged_df:
        invalid_df = staged_df.where(~is_accepted)
        valid_df = staged_df.where(is_accepted)
        results = {
            "quarantine": invalid_df.select("file_id", "file_path", "record", reason),
            "accepted": valid_df.select("file_id", *MOVIES.schema.names),
            "files": validation.count_verdicts_per_file(staged_df),
        }
        return store_all(results, output)


def quarantine_impossible_rows(movies: DataFrame, output: str) -> dict[str, DataFrame]:
    """Quarantine each invalid row once with its ``violations`` and write valid rows unchanged."""
    validated_df = validation.with_violations(movies)
    has_violations = size("violations") > 0
    results = {
        "quarantine": validated_df.where(has_violations),
        "accepted": validated_df.where(~has_violations).drop("violations"),
    }
    # Write sequentially: for a local relation, Spark evaluates the rules during planning, and two
    # threads would overwrite each other's state in the shared array functions.
    return {name: store(df, f"{output}/{name}") for name, df in results.items()}
