"""Predict a movie's primary genre with naive Bayes."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    get,
    lit,
    log1p,
)

from reelstats.functions.columns import array_literal
from reelstats.functions.lists import split_list
from reelstats.models.clues import (
    TERM_HASH_BUCKETS,
    Examples,
    Predictions,
    compute_feature_statistics,
)
from reelstats.workspace import stage


def predict_genre(
    movies: DataFrame, genre_aliases: DataFrame, term_slots: int = TERM_HASH_BUCKETS
) -> Predictions:
    """Predict the first entry of ``genres`` from the other columns, training on standard genres.

    The evaluation reports the held-out ``accuracy`` and the ``baseline_accuracy`` of always
    predicting the most frequent genre, which is also the fallback for rows with no known features.
    """
    standard_genres = genre_aliases.select(
        col("genre").alias("standard_genre")
    ).distinct()
    labelled = movies.join(
        standard_genres, split_list("genres")[0] == col("standard_genre"), "left"
    )
    examples = Examples.of(labelled, "genres", col("standard_genre"), term_slots)
    # Collects one row per standard genre, most frequent first.
    genre_counts = (
        examples.training.groupBy("known")
        .count()
        .orderBy(desc("count"), "known")
        .collect()
    )
    baseline = lit(genre_counts[0].known if genre_counts else None).cast("string")
    predictions = examples.to_predict.withColumn("predicted_genre", baseline)
    if genre_counts:
        predictions = predictions.join(
            _predict_most_likely_genres(examples, dict(genre_counts)), "row_id", "left"
        )
        predictions = predictions.withColumn(
            "predicted_genre", coalesce("likeliest", baseline)
        )
    predictions = stage(
        predictions.select(
            "movie_id", col("known").alias("known_genre"), "predicted_genre"
        )
    )
    label = col("known_genre")
    evaluation = predictions.agg(
        F.count(label).alias("held_out_rows"),
        avg((label == col("predicted_genre")).cast("int")).alias("accuracy"),
        avg((label == baseline).cast("int")).alias("baseline_accuracy"),
    )
    return Predictions(predictions, evaluation)


def _predict_most_likely_genres(
    examples: Examples, genre_counts: dict[str, int]
) -> DataFrame:
    """Return ``row_id, likeliest`` for prediction rows that have a feature seen in training."""
    genres = array_literal(list(genre_counts), "string")
    priors = [count / sum(genre_counts.values()) for count in genre_counts.values()]
    training = examples.training.withColumn(
        "genre", array_position(genres, col("known")) - 1
    )
    genre = col("genre")
    prior_rows = examples.prior_rows
    # Each feature's contribution to a genre's log-odds, up to a constant shared by all genres.
    log_likelihoods = [
        log1p(count_if(genre == index) / (prior_rows * prior))
        for index, prior in enumerate(priors)
    ]
    log_odds = (
        F.sum(get("statistics", index)) + log(prior)
        for index, prior in enumerate(priors)
    )
    best_position = array_position("odds", array_max("odds")).cast("int")
    return (
        compute_feature_statistics(
            examples.to_predict, training, log_likelihoods, examples.slots
        )
        .groupBy("row_id")
        .agg(array(*log_odds).alias("odds"))
        .select("row_id", element_at(genres, best_position).alias("likeliest"))
    )
