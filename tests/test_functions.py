"""Tests for column expressions on edge-case values. The corrupted text is synthetic test data."""

import pytest
from pyspark.sql.functions import col

from shelfspark.frames import create_literal_df
from shelfspark.functions import dates, keys, text, values, vectors
from tests.support import session_with

DECIMAL_CASES = {
    **dict.fromkeys(["4", "4.", "4.0", " 4 ", "4\n", "\x0b+4\t", "40e-1", "004"], 4.0),
    **{"-.5": -0.5, "0": 0.0},
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "d",
            "\x00",
            "4,5",
            "NaN",
            "Infinity",
            "1e999",
            "4d",
            "0x1p2",
            "4\x00",
            "٤",
        ]
    ),
}
INTEGER_CASES = {
    **dict.fromkeys(
        ["2013", " 2013 ", "2013.7", "2013.", "\t+2013\n", "0000000000002013"], 2013
    ),
    **{"-3.9": -3, "2147483647": 2**31 - 1, "-2147483648": -(2**31)},
    **dict.fromkeys(
        [None, "", "2o13", "1e3", ".7", "1,204", "2147483648", "20 13", " 2013"]
    ),
}
LENGTH_CASES = {
    None: 0,
    "": 0,
    "  ": 0,
    "\n": 2,
    "\nfoo bar": 3,
    "foo\tbar\n\nbaz ": 3,
    "a\x0bb": 2,
    "a b": 1,
}
NORMALIZED_TEXT_CASES = {
    "Hello, World!\nNext line": "hello worldnext line",
    "Été à 2": "t  2",
    "...": "",
    None: None,
}
WORD_COUNT_CASES = {"hello worldnext line": 3, "t  2": 3, "": 1, " ": 2, None: -1}
CONTROL_CHAR_CASES = {"a\tb\x00c\x1f": "abc", " \x7fé ": " \x7fé ", None: ""}
MONTH_CASES = {
    "Mon Mar 31 23:30:00 -0700 2014": "2014-04",
    "Sun Jan 01 00:30:00 +0530 2017": "2016-12",
    "Sat Feb 29 12:00:00 +0000 2016": "2016-02",
    "Wed Dec 31 23:59:59 +0000 1969": "1969-12",
    "Sun Feb 29 12:00:00 +0000 2015": None,
    "Tue Mar 04 24:00:00 -0800 2014": None,
    "Tue Mar 04 21:07:60 -0800 2014": None,
    "Tue Mar 04 21:07:09 -9900 2014": None,
    "Tue Mar 4 21:07:09 -0800 2014": None,
    " Tue Mar 04 21:07:09 -0800 2014": None,
    "2014-03-04": None,
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (values.decimal_value, DECIMAL_CASES),
        (values.integer_value, INTEGER_CASES),
        (
            values.is_filled,
            {None: False, "": False, "  ": False, "\t": True, " a": True},
        ),
        (text.review_length, LENGTH_CASES),
        (text.plain_words, NORMALIZED_TEXT_CASES),
        (text.plain_word_count, WORD_COUNT_CASES),
        (text.printable, CONTROL_CHAR_CASES),
        (lambda col_name: dates.utc_month(dates.review_instant(col_name)), MONTH_CASES),
    ],
)
def test_text_parsing_is_independent_of_ansi_mode_and_time_zone(
    spark, expression, expected, ansi
):
    session = session_with(
        spark,
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"},
    )
    df = create_literal_df(session, [(value,) for value in expected], "text string")
    assert dict(df.select("text", expression("text")).collect()) == expected


def test_round_half_up_tolerates_floating_point_error(spark):
    df = create_literal_df(
        spark, [(1.005,), (2.675,), (3.1249999999999996,), (3.12499,)], "mean double"
    )
    assert [
        row[0] for row in df.select(values.round_half_up(col("mean"), 2)).collect()
    ] == [1.01, 2.68, 3.13, 3.12]


def test_review_key_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    suffixes = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("a", None),
        (None, "a"),
        ("a:1:b", ""),
        ("a", "b:0:"),
    ]
    df = create_literal_df(
        spark,
        [("u", "b", *suffix) for suffix in suffixes],
        " string, ".join(keys.REVIEW_KEY_COLUMNS) + " string",
    )
    assert df.select(keys.review_key()).distinct().count() == len(suffixes)


def test_l2_normalize_is_exactly_scale_invariant(spark):
    scaled_rows = [
        ([factor * value for value in (1.0, 0.0, -3.0, 7.0)],)
        for factor in (1, 3, 7, 11, 1000)
    ]
    df = create_literal_df(
        spark, [*scaled_rows, ([0.0] * 4,), (None,)], "vector array<float>"
    )
    *unit_vectors, zero_result, null_result = (
        row[0] for row in df.select(vectors.l2_normalize("vector")).collect()
    )
    assert unit_vectors == [unit_vectors[0]] * 5 and unit_vectors[0] == pytest.approx(
        [value / 59**0.5 for value in (1, 0, -3, 7)]
    )
    assert zero_result is None and null_result is None
