"""Rank the full catalogue and write the result."""

from pyspark.sql import DataFrame

from reelstats.operators.cleaning import rated
from reelstats.operators.rankings import rank_catalog
from reelstats.sources.results import store


def write_ranking(movies: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite ``<output>/ranking`` with all rated films, sorted within and across files."""
    return {"ranking": store(rank_catalog(rated(movies)), f"{output}/ranking")}
