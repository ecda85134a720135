"""Secret detection and redaction using only built-in Spark functions.

Three regexes match well-known secret formats. In addition, every long run of key characters is
scored by two character-level first-order Markov models, one for random strings and one for ordinary
identifiers, and is flagged if it is far more likely under the random model. Each row is processed
independently, so a scan needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    overlay,
    pmod,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reelstats.functions.columns import array_literal, record
from reelstats.llm.samples import bounded_sample
from reelstats.llm.tables import null_to_empty

# Tie-break order for spans with the same start. The last kind is detected by the Markov models.
SECRET_TYPES = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
PLACEHOLDER = "[REDACTED]"

# Common words in code identifiers, which the model would not learn from prose alone.
CODE_WORDS = """
    account add api application array async backup buffer build by cache callback check class click
    client config connection context controller count create current data database default delete
    display document error event exception export factory field file filter format function get
    handler helper http id image import index input item java json key length library limit list
    load local lock main manager map max message method model module name network number object
    output package page path project property public query queue read request response result
    retry row schema service session set size source src status string switch system table test
    text thread timeout type update url user utils value version view window worker write
""".split()

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_BOOTSTRAP_DOCUMENTS = 1000
_IDENTIFIERS_PER_DOCUMENT = 4
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector holding character-bigram log-likelihood ratios and score thresholds."""

    log_ratios: list[float]
    min_total: float = 6.0
    min_per_character: float = 0.3

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretScanner":
        """Fit on the character bigrams in ``samples`` (``value`` string, ``is_random`` boolean).

        Rows with nulls and characters outside the candidate alphabet are ignored. Unless both
        labels have samples, the models cannot be compared and only the regexes detect secrets.
        """
        bigrams = regexp_extract_all("value", lit(f"(?=([{_ALPHABET}]{{2}}))"))
        labelled_bigrams = samples.select(
            "is_random", explode(bigrams).alias("pair")
        ).dropna()
        counts = {True: Counter(), False: Counter()}
        # Safe to collect: at most two rows per bigram of the 66-character alphabet.
        for is_random, bigram, count in (
            labelled_bigrams.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        if not all(counts.values()):
            return cls([0.0] * len(_ALPHABET) ** 2)
        probabilities = zip(
            _estimate_transition_probabilities(counts[True]),
            _estimate_transition_probabilities(counts[False]),
        )
        return cls(
            [
                round(math.log(p_random / p_identifier), 4)
                for p_random, p_identifier in probabilities
            ]
        )

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio (random vs. identifier) of a string of key characters."""
        log_ratios = array_literal(self.log_ratios, "double")
        alphabet = lit(_ALPHABET)

        def sum_log_ratios(encoded: Column) -> Column:
            def char_index(pos: Column) -> Column:
                # Unlike strings, binary values are indexed in constant time.
                return instr(alphabet, substring(encoded, pos, 1).cast("string")) - 1

            def add_bigram_score(acc: Column, pos: Column) -> Column:
                return acc + get(
                    log_ratios, char_index(pos - 1) * len(_ALPHABET) + char_index(pos)
                )

            return aggregate(
                sequence(lit(2), length(encoded)), lit(0.0), add_bigram_score
            )

        return _let(candidate.cast("binary"), sum_log_ratios)

    def spans(
        self, text: Column | str = "text", whole_assignments: bool = False
    ) -> Column:
        """Return all secret spans in a text as ``kind, start, end``, sorted by start, then kind.

        Offsets are zero-based code points and the end is exclusive. An assignment's span covers
        the assigned value, or starts at its keyword if ``whole_assignments`` is set. Spans of
        different kinds may overlap. Null and empty texts have no spans.
        """

        def is_long_enough(value: Column) -> Column:
            return length(value) >= MIN_ASSIGNED_LENGTH

        def is_likely_random(candidate: Column) -> Column:
            threshold = greatest(
                lit(self.min_total), length(candidate) * self.min_per_character
            )
            return self.log_ratio(candidate) >= threshold

        text = null_to_empty(text)
        all_spans = concat(
            _find_match_spans(
                text, "assign", ASSIGNMENT_PATTERN, 2, is_long_enough, whole_assignments
            ),
            _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", HEX_STRING_PATTERN),
            _find_match_spans(
                text, "random", CANDIDATE_PATTERN, accept=is_likely_random
            ),
        )
        return transform(
            sort_array(all_spans),
            lambda x: record(kind=x["kind"], start=x["start"], end=x["end"]),
        )

    def redact(
        self, text: Column | str = "text", placeholder: str = PLACEHOLDER
    ) -> Column:
        """Replace each merged span of secrets with one placeholder; null text stays null."""

        def replace_spans(spans: Column) -> Column:
            redacted = array_join(
                _split_around_spans(text, _merge_span_boundaries(spans)), placeholder
            )
            return coalesce(when(size(spans) > 0, redacted), text)

        return _let(self.spans(text), replace_spans)


def bootstrap_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic labelled samples for an unlabelled corpus.

    Ordinary identifiers are built from ``CODE_WORDS`` and the words of at most ``max_documents``
    sampled documents, in common naming styles and with repeated separator or padding characters.
    Random strings are hash digests encoded in the alphabets that key generators use.
    """
    sampled_ids = bounded_sample(docs.select("doc_id").dropna(), max_documents)
    plain_words = regexp_extract_all("text", lit(r"(?<!\S)([a-z]{1,40})[.,]?(?!\S)"))
    corpus_words = docs.join(broadcast(sampled_ids), "doc_id", "semi").select(
        "doc_id", plain_words
    )
    code_words = docs.sparkSession.range(_BOOTSTRAP_DOCUMENTS, numPartitions=1).select(
        bitwise_not("id"), array_literal(CODE_WORDS, "string")
    )
    sample_index = explode(sequence(lit(1), lit(_IDENTIFIERS_PER_DOCUMENT)))
    seed_rows = (
        corpus_words.union(code_words)
        .toDF("origin", "words")
        .withColumn("draw", sample_index)
    )
    seed = xxhash64("origin", "draw")
    samples = [
        record(value=x, is_random=False)
        for x in _generate_identifiers(col("words"), seed)
    ]
    samples += [record(value=x, is_random=True) for x in _generate_random_strings(seed)]
    return seed_rows.select(inline(array(*samples)))


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    def sample_word(pos: int) -> Column:
        return get(words, pmod(F.hash(seed, lit(pos)), greatest(size(words), lit(1))))

    def to_upper(text: Column) -> Column:
        return translate(text, string.ascii_lowercase, string.ascii_uppercase)

    def capitalise(word: Column) -> Column:
        return overlay(word, to_upper(left(word, lit(1))), 1)

    first, second, third = map(sample_word, range(3))
    separator = get(lit(list("__-/")), pmod(F.hash(seed), 4))
    pad_char = get(lit(list("-_/+xX0")), pmod(F.hash(seed), 7))
    return [
        concat(repeat(pad_char, 6), first),
        concat(first, separator, second, separator, third),
        concat(first, capitalise(second), capitalise(third)),
        to_upper(concat_ws("_", first, second, third)),
        concat(second, third, separator, pmod(seed, 10**8).cast("string")),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    return [
        left(digest, lit(32)),
        base64,
        translate(base64, "+/", "-_"),
        translate(base62, lower, upper),
        translate(base62, upper, lower),
    ]


def _estimate_transition_probabilities(bigram_counts: Mapping[str, int]) -> list[float]:
    """Estimate ``P(next | previous)`` for all bigrams, smoothed by a character-class Markov chain."""
    char_to_class = {
        char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
    }
    context_counts = Counter()
    class_bigram_counts = Counter()
    class_context_counts = Counter()
    for (prev_char, next_char), count in bigram_counts.items():
        context_counts[prev_char] += count
        class_context_counts[char_to_class[prev_char]] += count
        class_bigram_counts[char_to_class[prev_char], char_to_class[next_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        prev_class = char_to_class[prev_char]
        next_class = char_to_class[next_char]
        p_class = (class_bigram_counts[prev_class, next_class] + 1) / (
            class_context_counts[prev_class] + len(_CHARACTER_CLASSES)
        )
        p_prior = (0.92 * p_class + 0.08 / len(_CHARACTER_CLASSES)) / len(next_class)
        p_bigram = (bigram_counts.get(prev_char + next_char, 0) + 50 * p_prior) / (
            context_counts[prev_char] + 50
        )
        return 0.75 * p_bigram + 0.25 * p_prior

    return [
        estimate_probability(prev_char, next_char)
        for prev_char in _ALPHABET
        for next_char in _ALPHABET
    ]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside lambdas, Spark would recompute it on each use."""
    return transform(array(value), body)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) with a Hillis-Steele scan."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return _let(numbers, scan)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    accept: Callable[[Column], Column] = isnotnull,
    whole_match: bool = False,
) -> Column:
    """Return the spans of ``group`` that pass ``accept``, in leftmost non-overlapping matches.

    The capture group must end where its match ends. With ``whole_match``, each span covers the
    entire match rather than just the accepted group.

    Spark does not report match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them. This only runs for texts with an accepted match.
    """

    def locate_spans(values: Column) -> Column:
        def build_span(end: Column, matched_text: Column) -> Column:
            return record(
                start=end - length(matched_text),
                order=SECRET_TYPES.index(kind),
                end=end,
                kind=kind,
            )

        gaps = F.slice(split(text, pattern), 1, size(values))
        matches = regexp_extract_all(text, lit(pattern), 0)
        ends = _prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        spans = zip_with(ends, matches if whole_match else values, build_span)
        spans = F.filter(spans, lambda _, i: accept(values[i]))
        return when(exists(values, lambda x: accept(x)), spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), group), locate_spans)


def _merge_span_boundaries(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a flat ``start, end, start, end, ...`` array."""
    start_events = transform(spans, lambda x: record(at=x["start"], closes=-1))
    end_events = transform(spans, lambda x: record(at=x["end"], closes=1))

    def find_outer_boundaries(events: Column) -> Column:
        def get_offset_if_outermost(event: Column, balance: Column) -> Column:
            return when(balance == least(event["closes"], lit(0)), event["at"])

        return array_compact(
            zip_with(events, _prefix_sums(events["closes"]), get_offset_if_outermost)
        )

    return _let(sort_array(concat(start_events, end_events)), find_outer_boundaries)


def _split_around_spans(text: Column | str, boundaries: Column) -> Column:
    """Return the text segments before, between and after the spans delimited by ``boundaries``.

    Substring cost is linear in the start offset, so segments are extracted from short blocks.
    """

    def extract_segments(inputs: Column) -> Column:
        def extract_segment(index: Column) -> Column:
            start = inputs["cuts"][2 * index]
            end = inputs["cuts"][2 * index + 1]
            first, last = (
                floor(offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                F.slice(inputs["blocks"], first + 1, last - first + 1), ""
            )
            return substring(block_text, start % _BLOCK_SIZE + 1, end - start)

        return transform(
            sequence(lit(0), shiftright(size(inputs["cuts"]), 1) - 1), extract_segment
        )

    split_offsets = concat(array(lit(0)), boundaries, array(length(text)))
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return _let(record(cuts=split_offsets, blocks=blocks), extract_segments)
