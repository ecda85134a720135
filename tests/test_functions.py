"""Test column expressions on edge cases."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from reelstats.functions import lists, numbers, periods, text


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {
                "1994": 1994,
                "1994.00": 1994,
                " -7 ": -7,
                "+3.": 3,
                "2e3": 2000,
                ".0": 0,
                "007": 7,
            },
            [
                "1994.5",
                "1994." + "0" * 30 + "1",
                "1994年",
                "1,234",
                "2147483648",
                "\t1",
                "1\n",
                ".",
            ],
        ),
        (
            IntegerType(),
            {
                "1.5e1": 15,
                "-1200E-2": -12,
                "0e-999999999999": 0,
                ".0000000000000000000007e22": 7,
            },
            ["1e-30", "1.0000000000000000000001e0", "15e-1", "1e999999999999", "3e9"],
        ),
        (DoubleType(), {"1e308": 1e308}, ["1e400", "-1e400", "9" * 400]),
        (LongType(), {"9007199254740993.0": 2**53 + 1}, [str(2**63), "1e30", "１２"]),
        (
            DoubleType(),
            {"8.5": 8.5, " .5": 0.5, "1.0E-4": 0.0001, "7": 7.0},
            ["NaN", "Infinity", "8d", "0x10", "8.5万", "-", " "],
        ),
    ],
)
def test_parse_number(spark, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    assert (
        apply(spark, lambda col: numbers.parse_number(col, data_type), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("counts", "mean"),
    [
        ({8.2: 11, 8.3: 9}, 8.25),
        ({-8.2: 11, -8.3: 9}, -8.25),
        ({8.2: 11 * 10**10 + 1, 8.3: 9 * 10**10}, 8.24),
        ({1.005: 1, None: 5}, 1.01),
        ({None: 1}, None),
        ({1e300: 1, 0.0: 1}, 5e299),
        ({math.inf: 1, 5.0: 1}, math.inf),
    ],
)
def test_rounded_mean_is_exact_on_ties(spark, counts, mean):
    df = spark.createDataFrame(list(counts.items()), "value double, copies bigint")
    assert (
        df.agg(numbers.rounded_mean(F.col("value"), F.col("copies"))).first()[0] == mean
    )


def test_word_tokenization_matches_python_split(spark):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    unicode_text = "x".join(characters)
    assert apply(spark, text.words, [unicode_text]) == {
        unicode_text: unicode_text.split()
    }


def test_han_bigrams_overlap_and_include_non_bmp_characters(spark):
    non_bmp_char = chr(0x20078)
    expected = {
        f"山{non_bmp_char}海，风a云": [f"山{non_bmp_char}", f"{non_bmp_char}海"],
        "山山山": ["山山", "山山"],
    }
    assert apply(spark, text.han_pairs, expected) == expected


def test_text_units_include_terms_and_han_bigrams(spark):
    expected = {"海风Storm吹, 42": ["storm", "42", "海风"]}
    assert apply(spark, text.text_units, expected) == expected


@pytest.mark.parametrize("delimiter", [".", "|", "\\", " + ", "、"])
def test_split_list_treats_delimiter_as_literal(spark, delimiter):
    delimited_text = f"a{delimiter}b{delimiter}"
    actual = apply(
        spark, lambda col: lists.split_list(col, delimiter), [delimited_text]
    )
    assert actual == {delimited_text: ["a", "b", ""]}


def test_periods_ignore_daylight_saving(spread_out):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    assert apply(spread_out, periods.hour_of, [dst_gap_timestamp], "timestamp_ntz") == {
        dst_gap_timestamp: datetime(2025, 3, 9, 2)
    }
    assert apply(spread_out, periods.week_of, [dst_gap_timestamp], "timestamp_ntz") == {
        dst_gap_timestamp: date(2025, 3, 3)
    }
