"""Predict a movie's year or score from its other columns.

Each feature is target-encoded as the mean deviation of its training rows from the global mean. A
linear regression then learns how to weight each feature type. It is fitted on out-of-fold encodings
to avoid target leakage: a rare feature would otherwise appear to predict its own row perfectly.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from reelstats.functions.numbers import sum_or_zero
from reelstats.models.clues import (
    TERM_HASH_BUCKETS,
    Examples,
    Predictions,
    compute_feature_statistics,
)
from reelstats.operators.cleaning import mode_subquery
from reelstats.operators.validation import SCORE_RANGE, YEAR_RANGE
from reelstats.workspace import stage

_FOLDS = 5


def predict_year(movies: DataFrame, term_slots: int = TERM_HASH_BUCKETS) -> Predictions:
    """Predict years and compare the held-out MAE with a most-frequent-year baseline."""
    examples = _build_examples(movies, "year", YEAR_RANGE, term_slots)
    predictions = _predict_target(examples).select(
        "movie_id",
        col("known").alias("known_year"),
        F.round("estimate").cast("int").alias("predicted_year"),
    )
    label = col("known_year")
    evaluation = predictions.withColumn(
        "baseline", mode_subquery(examples.training, "known")
    ).agg(
        count(label).alias("held_out_rows"),
        avg(F.abs(label - col("predicted_year"))).alias("mean_absolute_error"),
        avg(F.abs(label - col("baseline"))).alias("baseline_error"),
    )
    return Predictions(predictions, evaluation)


def predict_score(
    movies: DataFrame, term_slots: int = TERM_HASH_BUCKETS
) -> Predictions:
    """Predict scores and compare the held-out RMSE with a mean-score baseline."""
    examples = _build_examples(movies, "rating_score", SCORE_RANGE, term_slots)
    predictions = _predict_target(examples).select(
        "movie_id",
        col("known").alias("known_score"),
        col("estimate").alias("predicted_score"),
    )
    label = col("known_score")
    evaluation = predictions.withColumn(
        "baseline", examples.training.agg(avg("known")).scalar()
    ).agg(
        count(label).alias("held_out_rows"),
        sqrt(avg((label - col("predicted_score")) ** 2)).alias(
            "root_mean_squared_error"
        ),
        sqrt(avg((label - col("baseline")) ** 2)).alias("baseline_error"),
    )
    return Predictions(predictions, evaluation)


def _build_examples(
    movies: DataFrame, target: str, valid_range: tuple[float, float], term_slots: int
) -> Examples:
    label = when(col(target).between(*valid_range), col(target))
    return Examples.of(movies, target, label, term_slots)


def _predict_target(examples: Examples) -> DataFrame:
    """Add ``estimate`` to prediction rows, clipped to the training range; null if no labels."""
    label_stats = examples.training.agg(avg("known"), F.min("known"), F.max("known"))
    mean, min_label, max_label = label_stats.first()
    if min_label == max_label:
        return examples.to_predict.withColumn("estimate", lit(mean).cast("double"))
    encoded_features = _aggregate_feature_deviations(examples, mean)
    feature_cols = encoded_features.drop("row_id").columns
    labels = examples.rows.select("row_id", "movie_id", "known", "is_training")
    dataset = stage(
        labels.join(encoded_features, "row_id", "left").fillna(0.0, feature_cols)
    )
    features = array_to_vector(array(*feature_cols)).alias("features")
    model = LinearRegression(labelCol="known", solver="normal", regParam=0.01).fit(
        dataset.where("is_training").select("known", features)
    )
    weights = model.coefficients.toArray().tolist()
    weighted_features = (
        col(name) * weight for name, weight in zip(feature_cols, weights)
    )
    raw_estimate = F.round(sum(weighted_features, model.intercept), 3)
    estimate = least(greatest(raw_estimate, lit(min_label)), lit(max_label))
    return dataset.where(~col("is_training")).withColumn("estimate", estimate)


def _aggregate_feature_deviations(examples: Examples, mean: float) -> DataFrame:
    """Return the sum and weighted mean of feature deviations per ``row_id`` and feature type."""
    # Duplicate rows share a fold. Prediction rows go in an extra fold with no training rows.
    fold = when(col("is_training"), pmod(F.hash("slotted"), lit(_FOLDS))).otherwise(
        _FOLDS
    )
    dataset = examples.rows.withColumn("fold", fold)
    encoding_aggs = []
    prior_rows = examples.prior_rows
    for held_out_fold in range(_FOLDS + 1):
        deviation = when(col("fold") != held_out_fold, col("known") - mean)
        smoothed_count = count(deviation) + prior_rows
        encoding_aggs += [
            F.sum(deviation) / smoothed_count,
            count(deviation) / smoothed_count,
        ]
    statistics = compute_feature_statistics(
        dataset, dataset.where("is_training"), encoding_aggs, examples.slots
    )
    effects = statistics.withColumns(
        {
            "kind": examples.kind,
            "effect": get("statistics", 2 * col("fold")),
            "trust": get("statistics", 2 * col("fold") + 1),
        }
    )
    feature_aggs = []
    for index, feature_type in enumerate(examples.kinds):
        total_effect, total_weight = (
            sum_or_zero(when(col("kind") == index, col(name)))
            for name in ("effect", "trust")
        )
        feature_aggs.append(total_effect.alias(f"{feature_type.column}_sum"))
        feature_aggs.append(
            try_divide(total_effect, total_weight).alias(f"{feature_type.column}_mean")
        )
    return effects.groupBy("row_id").agg(*feature_aggs)
