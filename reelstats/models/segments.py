"""Cluster the catalogue into segments by year, score and popularity using k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expm1,
    expr,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from reelstats.operators.validation import YEAR_RANGE
from reelstats.workspace import checkpoint_rows

Centroids = dict[int, list[float]]

_FEATURE_COLUMNS = ("year_axis", "score_axis", "votes_axis")
_CELLS_PER_STDDEV = 8


@dataclass(frozen=True)
class Segments:
    """Movies with their assigned ``segment``, and each segment's size and unscaled centroid."""

    films: DataFrame
    centres: DataFrame


def cluster_movies(
    rated_movies: DataFrame,
    n_clusters: int = 8,
    tolerance: float = 0.015,
    seed: int = 1,
) -> Segments:
    """Cluster movies with a valid year and vote count by year, score and log votes.

    K-means runs on a fine grid weighted by movie count, which barely grows with the catalogue. The
    centroids are then refined on individual movies until the fraction closer to another segment's
    mean than to their own is at most ``tolerance``, which usually holds on the first iteration.
    """
    movies = rated_movies.where(
        col("year").between(*YEAR_RANGE) & (col("rating_count") >= 0)
    ).select("movie_id", "year", "rating_score", "rating_count")
    points = _standardise(movies)
    centroids = _cluster_grid(points, n_clusters, seed)
    while centroids:
        assigned = points.withColumn("segment", _nearest_centroid(centroids))
        means = dict(
            assigned.groupBy("segment")
            .agg(array(*map(avg, _FEATURE_COLUMNS)))
            .collect()
        )
        is_reassigned = col("segment") != _nearest_centroid(means)
        if assigned.agg(avg(is_reassigned.cast("int"))).first()[0] <= tolerance:
            break
        centroids = means
    segmented = points.select(
        *movies.columns, _nearest_centroid(centroids).alias("segment")
    )
    segment_stats = segmented.groupBy("segment").agg(
        count("*").alias("movie_count"),
        avg("year").alias("year"),
        avg("rating_score").alias("rating_score"),
        expm1(avg(log1p("rating_count"))).alias("rating_count"),
    )
    return Segments(segmented, segment_stats)


def _standardise(movies: DataFrame) -> DataFrame:
    """Add the three feature columns scaled to mean 0 and variance 1; constant features become 0."""
    features = [col("year"), col("rating_score"), log1p("rating_count")]
    moments = movies.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return movies.withColumns(
        {
            name: (feature - mean) / stddev if stddev and stddev > 0 else lit(0.0)
            for name, feature, (mean, stddev) in zip(
                _FEATURE_COLUMNS, features, moments
            )
        }
    )


def _cluster_grid(points: DataFrame, n_clusters: int, seed: int) -> Centroids:
    cell = struct(*(floor(col(name) * _CELLS_PER_STDDEV) for name in _FEATURE_COLUMNS))
    cells = checkpoint_rows(
        points.groupBy(cell.alias("cell")).agg(
            array_to_vector(array(*map(avg, _FEATURE_COLUMNS))).alias("features"),
            count("*").alias("films"),
        )
        # Sort so that the seeded centroid initialisation is deterministic.
        .orderBy("cell")
    )
    centroids = [row.features.toArray() for row in cells.take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        kmeans = KMeans(
            k=n_clusters, weightCol="films", seed=seed, maxIter=50, tol=0.02
        )
        centroids = kmeans.fit(cells).clusterCenters()
    return {segment: centroid.tolist() for segment, centroid in enumerate(centroids)}


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the segment ID of the nearest centroid, breaking ties by lowest ID."""
    if not centroids:
        return lit(0)

    def build_candidate_sql(segment: int, centroid: list[float]) -> str:
        squared_diffs = (
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        return f"named_struct('distance', {' + '.join(squared_diffs)}, 'segment', {segment})"

    candidates = (
        expr(build_candidate_sql(segment, centroid))
        for segment, centroid in centroids.items()
    )
    return array_min(array(*candidates))["segment"]
