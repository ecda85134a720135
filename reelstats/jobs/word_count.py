"""Find the most frequent words in film summaries from raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.words import count_words, get_most_frequent_words
from reelstats.sources.csv_files import read_csv_text
from reelstats.sources.folders import mark_complete
from reelstats.sources.results import store


def write_top_words(
    spark: SparkSession, source: str, output: str, limit: int = 10
) -> dict[str, DataFrame]:
    """Overwrite ``<output>/top_words`` with the most frequent summary words; mark it complete."""
    output_path = f"{output}/top_words"
    word_counts = count_words(read_csv_text(spark, source))
    top_words = store(get_most_frequent_words(word_counts, limit), output_path)
    mark_complete(spark, output_path)
    return {"top_words": top_words}
