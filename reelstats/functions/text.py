"""Tokenize text into words, terms and Han character n-grams."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_extract_all, regexp_replace

# Regex character class contents. WHITE_SPACE is the Unicode White_Space property; BLANK adds four
# separator control characters to match Python's str.split(). Java checks listed Latin-1 characters
# in one step but each range separately, so using ranges here makes matching 20x slower.
WHITE_SPACE = r"\t\n\x0B\f\r\x85\p{Z}"
BLANK = r"\x1C\x1D\x1E\x1F" + WHITE_SPACE


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(f"[^{BLANK}]+"), 0)


def terms(text: Column | str) -> Column:
    """Lowercase the text and extract sequences of Unicode letters, marks and numbers."""
    return regexp_extract_all(lower(text), lit(r"(?:\p{L}+|[\p{M}\p{N}])++"), 0)


def han_runs(text: Column | str) -> Column:
    """Extract contiguous sequences of Han characters."""
    return regexp_extract_all(text, lit(r"\p{IsHan}+"), 0)


def han_windows(text: Column | str, min_length: int, max_length: int) -> Column:
    """Extract the longest Han n-gram at each position, from ``min_length`` to ``max_length``."""
    return regexp_extract_all(
        text, lit(rf"(?=(\p{{IsHan}}{{{min_length},{max_length}}}))"), 1
    )


def han_pairs(text: Column | str) -> Column:
    """Extract overlapping Han bigrams. A sequence of n characters yields n - 1 bigrams."""
    return han_windows(text, 2, 2)


def text_units(text: Column | str) -> Column:
    """Tokenize text in any script, using bigrams for Han characters and terms for the rest."""
    non_han_terms = regexp_extract_all(
        lower(text), lit(r"[\p{L}\p{M}\p{N}&&\P{IsHan}]+"), 0
    )
    return concat(non_han_terms, han_pairs(text))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")
