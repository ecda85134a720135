"""Quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

Labelled documents are split by id. One third is used to propose a few candidate cutoff sets per
stratum, from strict to lenient. The other two thirds are the holdout used to certify them: each set
gets an exact binomial (Clopper-Pearson) upper bound on the fraction of good documents it rejects,
with a Bonferroni correction across all sets and strata. Each stratum uses its strictest set
whose bound is within the allowed risk. See Angelopoulos et al., "Learn then Test" (2021).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    min_by,
    size,
    struct,
    try_divide,
)

from reelstats.llm.arrays import (
    lengths_to_segment_ids,
    reduce_segments,
    to_struct_array,
    apply_arrow_udf,
)
from reelstats.llm.samples import get_valid_labels
from reelstats.llm.tables import in_fold
from reelstats.llm.words import (
    CAPITALS,
    CHARACTER_STARTS,
    Words,
    extend,
    span_hashes,
    window_hashes,
)
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# The number of bad documents a candidate cutoff must reject to offset each good one it rejects.
FALSE_REJECTION_COSTS = (1, 4, 16)
# Cutoffs are multiples of 0.01.
_STEPS = 100


def quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``SIGNALS`` columns and ``base_failed`` for every row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are
    ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words
    covered by a repeated word 8-gram. The base rule rejects texts with fewer than 20 words or more
    than 30% repeated words. Null and empty texts have all-zero signals, so they fail.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals = apply_arrow_udf(_measure, schema, "text").alias("signals")
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.select("doc_id", col(stratum).alias("stratum"), signals)
        .select("doc_id", "stratum", "signals.*")
        .withColumn("base_failed", base_failed)
    )


def certify_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Return ``stratum, cutoffs, n_holdout, n_rejected, risk_bound`` for each certifiable stratum.

    With probability ``confidence``, jointly across strata, the cutoffs reject at most a fraction
    ``risk`` of the good documents that pass the base rule. This assumes the labelled documents
    (``doc_id``, ``quality`` of 0 or 1) are randomly sampled within their stratum. A stratum is
    omitted if it has too few labels to meet the bound, or if no rule has a positive gain.
    """
    labelled = signals.where(~col("base_failed")).join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    is_train = in_fold(0, 3)
    candidates = stage(_propose_cutoffs(labelled.where(is_train)))
    holdout = labelled.where(~is_train & (col("label") == 1))
    rejection_counts = (
        join_lookup(holdout, candidates, ["stratum"])
        .groupBy("stratum", "price")
        .agg(
            count("*").alias("n_holdout"),
            count_if(size(_violated_rules()) > 0).alias("n_rejected"),
        )
    )
    alpha = (1 - confidence) / max(candidates.count(), 1)

    @arrow_udf("double")
    def compute_risk_bound(rejected: pa.Array, total: pa.Array) -> pa.Array:
        counts = zip(rejected.to_pylist(), total.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, alpha) for pair in counts], pa.float64()
        )

    result = struct("cutoffs", "n_holdout", "n_rejected", "risk_bound")
    return (
        join_lookup(rejection_counts, candidates, ["stratum", "price"])
        .withColumn("risk_bound", compute_risk_bound("n_rejected", "n_holdout"))
        .where(col("risk_bound") <= risk)
        .groupBy("stratum")
        .agg(min_by(result, "price").alias("boldest"))
        .select("stratum", "boldest.*")
    )


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``, ``broken_rules`` and the stratum's ``risk_bound`` to ``signals``.

    In a stratum without cutoffs only the base rule applies, and the bound is null.
    """
    return join_lookup(signals, cutoffs, ["stratum"], "left").select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~col("base_failed") & (size(_violated_rules()) == 0)).alias("kept"),
        "stratum",
        _violated_rules().alias("broken_rules"),
        "risk_bound",
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality signals in one pass, certify cutoffs using all labels, and apply them.

    Returns one row per row of ``docs``, including duplicates and rows with a null id. Null is its
    own stratum, other columns are ignored, and a ratio equal to its cutoff passes.
    """
    signals = stage(quality_signals(docs, stratum))
    return apply_cutoffs(
        signals, stage(certify_cutoffs(signals, labels, risk, confidence))
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= events) = alpha``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _rule_ratios() -> Column:
    """Map each rule to a ratio from 0 to 1 (higher is worse), or null for a text without words."""
    words_per_character = try_divide("n_words", "word_chars")
    ratios = {
        "symbols": try_divide("n_symbols", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
        "short_words": words_per_character,
        "long_words": 1 - words_per_character,
    }
    return map_from_arrays(lit(list(ratios)), array(*ratios.values()))


def _violated_rules() -> Column:
    return map_keys(
        map_filter(_rule_ratios(), lambda rule, ratio: ratio > col("cutoffs")[rule])
    )


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return ``stratum, price, cutoffs`` with the best cutoff for each rule that has positive gain.

    Ties go to the most lenient cutoff. Each cutoff lies midway between observed ratios.
    """
    histogram = (
        labelled.select(
            "stratum", "label", explode(_rule_ratios()).alias("rule", "share")
        )
        .groupBy("stratum", "rule", ceil(col("share") * _STEPS).alias("step"))
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
        .withColumn("price", explode(lit(list(FALSE_REJECTION_COSTS))))
    )
    rule_window = Window.partitionBy("stratum", "price", "rule").orderBy(desc("step"))
    midpoint = floor((col("step") - 1 + lead("step").over(rule_window)) / 2) / _STEPS
    gain = F.sum(col("bad") - col("price") * col("good")).over(rule_window)
    return (
        histogram.withColumns({"gain": gain, "cutoff": midpoint})
        .where((col("gain") > 0) & col("cutoff").isNotNull())
        .groupBy("stratum", "price", "rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
        .groupBy("stratum", "price")
        .agg(map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs"))
    )


def _measure(texts: pa.Array) -> pa.StructArray:
    words = Words.between_spaces(texts)
    n_lines, n_dup_lines = _line_counts(words)
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.count_bytes(CHARACTER_STARTS),
        n_symbols=words.count_bytes(SYMBOLS),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_capitals=words.count_bytes(CAPITALS),
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within a text; ``n`` equal hashes give ``n - 1`` pairs."""
    keys = extend(hashes, texts.view(np.uint64))
    order = keys.argsort()
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    has_word = np.diff(words.starts.searchsorted(newlines)) > 0
    starts = newlines[:-1][has_word] + 1
    ends = newlines[1:][has_word]
    n_lines = np.diff(starts.searchsorted(words.borders))
    text_ids = lengths_to_segment_ids(n_lines)
    duplicates, _ = _find_duplicate_pairs(
        span_hashes(words.raw, starts, ends), text_ids
    )
    return n_lines, np.bincount(text_ids[duplicates], minlength=len(n_lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts, counts = window_hashes(words.hashes(), words.offsets, REPEAT_WINDOW)
    repeat_starts = starts[
        np.concatenate(_find_duplicate_pairs(hashes, lengths_to_segment_ids(counts)))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return reduce_segments(np.add, is_repeated, words.offsets, np.int64)
