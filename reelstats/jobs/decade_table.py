"""Convert CSV deliveries to a columnar table so downstream jobs don't need to reparse them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, length

from reelstats.functions.numbers import sum_or_zero
from reelstats.functions.periods import decade_of
from reelstats.sources.csv_files import read_csv
from reelstats.sources.results import store
from reelstats.sources.tables import MOVIES


def build_decade_table(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Overwrite ``<output>/table`` with all raw records, partitioned by decade.

    Returns the written ``table`` and the control ``totals`` computed from it.
    """
    raw_df = read_csv(spark, source, MOVIES.schema).withColumn(
        "decade", decade_of(col("year"))
    )
    # Rebalance so small partitions produce one file and large ones are split across tasks.
    stored_df = store(
        raw_df.hint("rebalance", "decade"), f"{output}/table", partition_by="decade"
    )
    totals_df = stored_df.groupBy("decade").agg(
        count("*").alias("row_count"),
        count_distinct("movie_id").alias("film_count"),
        count("rating_score").alias("rated_count"),
        sum_or_zero("rating_count").alias("vote_sum"),
        sum_or_zero(length("summary")).alias("summary_chars"),
    )
    return {"table": stored_df, "totals": totals_df}
