"""Duplicate detection for films and deliveries, within and across ids, and film deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    lit,
    lower,
    posexplode,
    sha2,
    struct,
    trim,
    unhex,
    when,
)

from reelstats.functions.columns import column, replace_nan_with_null
from reelstats.operators.components import connected_components
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import get_top_n_per_group
from reelstats.workspace import stage


def _drop_null_ids(movies: DataFrame) -> DataFrame:
    return replace_nan_with_null(movies.where(col("movie_id").isNotNull()))


def audit_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Report the row count, distinct version count and conflicting columns per duplicated id.

    Duplicated ids are identified first, so only their rows are shuffled with all columns.
    """
    valid_movies = _drop_null_ids(movies)
    duplicate_ids = valid_movies.groupBy("movie_id").count().where(col("count") > 1)
    versions = (
        join_lookup(valid_movies, duplicate_ids, ["movie_id"], "left_semi")
        .groupBy(*map(column, valid_movies.columns))
        .agg(count("*").alias("_copies"))
    )

    def has_conflict(value: Column) -> Column:
        is_partly_null = count(value).between(1, count("*") - 1)
        return is_partly_null | (F.min(value) != F.max(value))

    conflicts = (
        when(has_conflict(column(name)), name)
        for name in valid_movies.drop("movie_id").columns
    )
    return versions.groupBy("movie_id").agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *conflicts).alias("differing_columns"),
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the row with the most votes per id, breaking ties by score, then the other columns."""
    priority_cols = ["rating_count", "rating_score"]
    tiebreak_cols = movies.drop("movie_id", *priority_cols).columns
    order_by = [
        *map(desc_nulls_last, priority_cols),
        *(column(name).asc_nulls_last() for name in tiebreak_cols),
    ]
    return get_top_n_per_group(
        _drop_null_ids(movies), ["movie_id"], order_by, 1, "_place"
    ).drop("_place")


def cluster_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Cluster ids that refer to the same film, labelling each with its cluster's min id and size.

    Ids match on year and title, or on year and original title, ignoring case and surrounding
    spaces. Matches are transitive. Each id is linked only to the lowest id with the same match
    key, so a common title adds just one edge per id.
    """
    valid_movies = _drop_null_ids(movies)
    match_keys = ["year", "kind", "name"]
    normalized_titles = array(lower(trim("title")), lower(trim("original_title")))
    titles = (
        valid_movies.where(col("year").isNotNull())
        .select("movie_id", "year", posexplode(normalized_titles).alias("kind", "name"))
        .where(col("name") != "")
    )
    shared_titles = (
        titles.groupBy(*match_keys)
        .agg(F.min("movie_id").alias("first_id"), F.max("movie_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
    )
    components = connected_components(
        join_lookup(titles, shared_titles, match_keys), "movie_id", "first_id"
    )
    cluster_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    clusters = (
        join_lookup(components, cluster_sizes, ["root"])
        .unionByName(cluster_sizes.withColumn("node", col("root")))
        .withColumnRenamed("node", "movie_id")
    )
    return (
        valid_movies.select("movie_id")
        .distinct()
        .join(clusters, "movie_id", "left")
        .select(
            "movie_id",
            coalesce("root", "movie_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier file's content, with its ``first_file_id``.

    Every job also loads these files, so their records are double-counted. The original is the
    earliest delivery, the lowest id on ties. Contents are read once and only digests are shuffled.
    """
    digest = unhex(sha2("csv_text", 256)).alias("digest")
    digests = stage(files.select("file_id", "file_name", "delivered_at", digest))
    first_file_id = F.min(struct("delivered_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(first_file_id, count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        join_lookup(digests, duplicate_digests, ["digest"])
        .where(col("file_id") != col("first_file_id"))
        .select("file_id", "file_name", "delivered_at", "first_file_id")
    )
