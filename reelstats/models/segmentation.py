"""Unsupervised word segmentation for unspaced Han text.

The initial lexicon holds n-grams whose parts co-occur far more often than by chance, extended until
no longer n-gram is cohesive. The text is then repeatedly segmented into its most likely sequence of
lexicon words, and the word counts are re-estimated. Fragments of longer words stop being selected
and are pruned. The lexicon is a DataFrame joined to the text, so its size is not limited.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    struct,
)

from reelstats.functions.columns import column
from reelstats.functions.numbers import sum_or_zero
from reelstats.functions.text import han_runs, han_windows
from reelstats.operators.joins import join_lookup
from reelstats.workspace import ensure_parallelism, stage

# All n-grams up to this length are counted; longer ones only if they have a cohesive prefix.
_INITIAL_MAX_WORD_LENGTH = 4
_MIN_OCCURRENCES = 3
# Minimum ratio of a word's observed count to the count expected from its parts, at every split.
_MIN_COHESION = 20.0
# Per-character cost of a lexicon entry. A word must save more description length than it costs.
_SPELLING_COST = log(2000)


def segmented_word_count(
    df: DataFrame, text_col: str = "summary", refinements: int = 1
) -> DataFrame:
    """Count the words in the Han runs of ``text_col``, most frequent first.

    Every Han character is assigned to exactly one word. Words have no maximum length, and the
    minimum occurrence count does not grow with the corpus size.
    """
    # Deduplicate runs so each is segmented once and duplicates create no spurious words in training.
    run_counts = (
        df.select(explode(han_runs(column(text_col))).alias("run"))
        .groupBy("run")
        .count()
    )
    runs = ensure_parallelism(
        stage(run_counts.withColumn("run_id", monotonically_increasing_id()))
    )
    occurrences, lexicon = _build_initial_lexicon(runs)
    for _ in range(refinements):
        lexicon = stage(
            _count_words(runs.withColumn("count", lit(1)), occurrences, lexicon)
        )
    return _count_words(runs, occurrences, lexicon).orderBy(desc("word_count"), "word")


def _build_initial_lexicon(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``run_id, start, word`` and ``word, word_count`` for unigrams and cohesive n-grams."""
    text_length = runs.agg(sum_or_zero(F.length("run"))).first()[0]
    max_length = _INITIAL_MAX_WORD_LENGTH
    length = F.length("word")
    occurrences = _prefixes(_windows(runs, 1, max_length), 1)
    ngrams = stage(_filter_frequent_strings(occurrences))
    while True:
        lexicon = stage(
            ngrams.where(length == 1).union(
                _filter_cohesive_strings(ngrams, text_length)
            )
        )
        prefixes = lexicon.where(length == max_length).select(col("word").alias("head"))
        if prefixes.isEmpty():
            return (
                stage(join_lookup(occurrences, lexicon, ["word"], "left_semi")),
                lexicon,
            )
        windows = _windows(runs, max_length + 1, 2 * max_length)
        with_prefix = windows.withColumn("head", left("window", lit(max_length)))
        extensions = stage(
            _prefixes(
                join_lookup(with_prefix, prefixes, ["head"], "left_semi"),
                max_length + 1,
            )
        )
        occurrences = occurrences.union(extensions)
        ngrams = ngrams.union(stage(_filter_frequent_strings(extensions)))
        max_length *= 2


def _windows(runs: DataFrame, min_length: int, max_length: int) -> DataFrame:
    windows = posexplode(han_windows("run", min_length, max_length)).alias(
        "start", "window"
    )
    return runs.select("run_id", windows)


def _prefixes(windows: DataFrame, min_length: int) -> DataFrame:
    with_length = windows.withColumn(
        "length", _explode_range(min_length, F.length("window"))
    )
    return with_length.select("run_id", "start", left("window", "length").alias("word"))


def _explode_range(first: int, last: Column) -> Column:
    return explode(sequence(lit(first), last))


def _filter_frequent_strings(occurrences: DataFrame) -> DataFrame:
    counts = occurrences.groupBy("word").agg(count("*").alias("word_count"))
    return counts.where(
        (col("word_count") >= _MIN_OCCURRENCES) | (F.length("word") == 1)
    )


def _filter_cohesive_strings(ngrams: DataFrame, text_length: int) -> DataFrame:
    """Keep the n-grams that meet the cohesion thresholds at every split point."""
    word, length = col("word"), F.length("word")
    splits = ngrams.where(length > 1).withColumn("cut", _explode_range(1, length - 1))
    parts = {"head": left(word, "cut"), "end": right(word, length - col("cut"))}
    for name, part in parts.items():
        counts = ngrams.toDF(name, f"{name}_count")
        splits = join_lookup(splits.withColumn(name, part), counts, [name], "left")
    # A long suffix may not have been counted; the full n-gram's count is a lower bound.
    expected_count = (
        col("head_count") / text_length * coalesce("end_count", "word_count")
    )
    return (
        splits.groupBy("word", "word_count")
        .agg((col("word_count") / F.max(expected_count)).alias("cohesion"))
        .where(col("cohesion") >= _MIN_COHESION)
        .where(col("word_count") * F.log("cohesion") >= _SPELLING_COST * length)
        .drop("cohesion")
    )


def _count_words(
    runs: DataFrame, occurrences: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count words in each run's most likely segmentation under ``lexicon``, weighted by ``count``.

    An out-of-vocabulary character is treated as a single-character word with the maximum cost.
    """
    max_cost = log(lexicon.agg(sum_or_zero("word_count")).first()[0] + 1)
    cost = max_cost - F.log(coalesce("word_count", lit(1)))
    candidate = struct(
        "start", (col("start") + F.length("word")).alias("end"), cost.alias("cost")
    )
    candidates = (
        join_lookup(occurrences, lexicon, ["word"], "left")
        .where(col("word_count").isNotNull() | (F.length("word") == 1))
        .groupBy("run_id")
        .agg(collect_list(candidate).alias("choices"))
    )
    weighted_runs = runs.join(candidates, "run_id").select(
        "run", col("count").cast("long"), "choices"
    )
    words = weighted_runs.mapInArrow(_segment_runs, "word string, count long")
    return words.groupBy("word").agg(F.sum("count").alias("word_count"))


def _segment_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.utf8_length(batch["run"]).to_numpy()
        is_word_start = _find_min_cost_boundaries(lengths, batch["choices"])
        text_bytes = "".join(batch["run"].to_pylist()).encode()
        char_offsets = np.flatnonzero(np.frombuffer(text_bytes, np.uint8) >> 6 != 0b10)
        word_offsets = np.append(char_offsets[is_word_start], len(text_bytes)).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, text_bytes))
        )
        counts = np.repeat(batch["count"].to_numpy(), lengths)[is_word_start]
        yield pa.record_batch({"word": words, "count": counts})


def _find_min_cost_boundaries(
    lengths: np.ndarray, candidates: pa.ListArray
) -> np.ndarray:
    """Return a mask of the characters that start a word on each run's minimum-cost (Viterbi) path.

    Vectorised across runs, one character position at a time. Ties go to the longer word.
    """
    starts, ends, costs = map(np.asarray, candidates.flatten().flatten())
    # A run has a node before each character and one after the last.
    final_nodes = np.cumsum(lengths + 1) - 1
    first_nodes = (final_nodes - lengths)[candidates.value_parent_indices()]
    sources = first_nodes + starts
    targets = first_nodes + ends
    min_costs = np.zeros(final_nodes[-1] + 1)
    backpointers = np.full(final_nodes[-1] + 1, -1)
    end_order = np.argsort(ends)
    for edges in np.split(end_order, np.flatnonzero(np.diff(ends[end_order])) + 1):
        path_costs = min_costs[sources[edges]] + costs[edges]
        ranked = np.lexsort((sources[edges], path_costs))
        nodes, best = np.unique(targets[edges][ranked], return_index=True)
        min_costs[nodes], backpointers[nodes] = (
            path_costs[ranked[best]],
            sources[edges][ranked[best]],
        )

    is_boundary = np.zeros(len(min_costs), bool)
    nodes = backpointers[final_nodes]
    while len(nodes := nodes[nodes >= 0]):
        is_boundary[nodes] = True
        nodes = backpointers[nodes]
    return np.delete(is_boundary, final_nodes)
