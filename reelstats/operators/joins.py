"""A many-to-one join that tolerates skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    There is no broadcast hint: adaptive query execution broadcasts the lookup if it is small
    enough, and otherwise splits the skewed partitions of ``df``. Splitting requires both sides to
    be shuffled for the join itself, which a plain equi-join skips when the lookup was just grouped
    by the same keys. Null-safe equality changes the join keys, which forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
