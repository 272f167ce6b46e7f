"""Example-based tests for parsing and decoding individual values."""

from datetime import datetime

from pyspark.sql import functions as F

from loglab.functions import weblog
from loglab.functions.verdicts import (
    HIGH,
    INVALID,
    LOW,
    NEGATIVE,
    NORMAL,
    POSITIVE,
    WORD_STEM_VOCABULARY,
    normalize_lenient,
)
from loglab.labs.decoding import decode_lenient, decode_strict
from loglab.operators.relational import split_fields
from tests.support import bag, make_df, make_lab_result_rows

CATALOG = [
    ("GLU", "Глюкоза", None, 3.5, 5.5),
    ("AB", "Антитела", None, None, None),
    ("CAP", "Upper bound only", None, None, 5.0),
    ("NAN", "Lower bound not a number", None, float("nan"), 5.0),
    ("INV", "Inverted range", None, 10.0, 5.0),
]
DROPPED, FAILED = "dropped", "failed"
# Maps (test code, raw value) to the expected (strict verdict, lenient verdict).
VERDICTS = {
    ("GLU", "4"): (NORMAL, NORMAL),
    ("GLU", "3.5"): (NORMAL, NORMAL),
    ("GLU", "5.5"): (NORMAL, NORMAL),
    ("GLU", "5."): (NORMAL, NORMAL),
    ("GLU", "6"): (HIGH, HIGH),
    ("GLU", ".5"): (LOW, LOW),
    ("GLU", "6,1"): (HIGH, "6,1"),
    ("GLU", "-1.5"): (INVALID, NEGATIVE),
    ("GLU", "+5"): (INVALID, POSITIVE),
    ("GLU", "1.2.3"): (INVALID, "1.2.3"),
    ("GLU", "."): (INVALID, "."),
    ("GLU", "1E3"): (INVALID, "1e3"),
    ("GLU", "5d"): (INVALID, "5d"),
    ("GLU", " 4"): (INVALID, " 4"),
    ("GLU", "4\n"): (INVALID, "4\n"),
    ("GLU", None): (INVALID, "nan"),
    ("AB", "+"): (POSITIVE, POSITIVE),
    ("AB", "Понижен"): (POSITIVE, POSITIVE),
    ("AB", "-"): (NEGATIVE, NEGATIVE),
    ("AB", "Обнаружено"): (NEGATIVE, NEGATIVE),
    ("AB", "положительно"): (INVALID, POSITIVE),
    ("AB", "Норма"): (INVALID, "норма"),
    ("AB", "7"): (NORMAL, None),
    ("CAP", "7"): (HIGH, HIGH),
    ("CAP", "3"): (NORMAL, None),
    ("NAN", "3"): (NORMAL, None),
    ("INV", "7"): (LOW, HIGH),
    ("XX", "+"): (DROPPED, POSITIVE),
    ("XX", "xyz"): (DROPPED, "xyz"),
    ("XX", "7"): (DROPPED, FAILED),
}


def apply_column_function(spark, column_fn, texts):
    return dict(
        make_df(spark, "text STRING", [(t,) for t in texts])
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def test_strict_and_lenient_decoding_return_expected_verdicts(spark):
    results_df = make_df(
        spark,
        "lab_results",
        make_lab_result_rows((1, code, value) for code, value in VERDICTS),
    )
    catalog_df = make_df(spark, "test_catalog", CATALOG)
    strict = {
        (row.test_code, row.raw_value): row.verdict
        for row in decode_strict(results_df, catalog_df).collect()
    }
    lenient = {
        (row.test_code, row.raw_value): FAILED if row.lookup_failed else row.verdict
        for row in decode_lenient(results_df, catalog_df).collect()
    }
    assert {
        case: (strict.get(case, DROPPED), lenient[case]) for case in VERDICTS
    } == VERDICTS


def test_decimal_bounds_are_compared_as_doubles(spark):
    catalog_df = spark.sql(
        "SELECT 'T' AS id, 'Test' AS name, 0.0BD AS min_value, 0.1BD AS max_value"
    )
    results_df = make_df(spark, "lab_results", make_lab_result_rows([(1, "T", "0.1")]))
    assert decode_strict(results_df, catalog_df).first().verdict == NORMAL
    assert decode_lenient(results_df, catalog_df).first().verdict == NORMAL


def test_normalize_lenient_uses_longest_prefix_match(spark):
    vocabulary = {
        NEGATIVE: ["о", *WORD_STEM_VOCABULARY[NEGATIVE]],
        POSITIVE: ["ОБНАРУЖ"],
    }
    expected = {
        "Обнаружено": POSITIVE,
        "Не обнаружено": NEGATIVE,
        "Ок": NEGATIVE,
        "Гемолиз": "гемолиз",
    }
    assert (
        apply_column_function(
            spark, lambda col: normalize_lenient(col, vocabulary), expected
        )
        == expected
    )


def test_parse_compact_time_accepts_only_valid_timestamps(spark):
    invalid = [
        "20230229120000",
        "20240101240000",
        "20240101120060",
        "00000101120000",
        "20240101",
        "20240101120000\n",
    ]
    expected = {
        "20240229235959": datetime(2024, 2, 29, 23, 59, 59),
        None: None,
    } | dict.fromkeys(invalid)
    assert apply_column_function(spark, weblog.parse_compact_time, expected) == expected


def test_browser_family_is_text_before_first_slash(spark):
    expected = {
        "Opera Mini/9.8": "Opera Mini",
        "Mozilla/5.0 Chrome/90": "Mozilla",
        "curl": "curl",
        "/1": "",
    }
    assert apply_column_function(spark, weblog.browser_family, expected) == expected


def test_split_fields_treats_separator_as_literal(spark):
    lines_df = make_df(spark, "data STRING", [('a|"b|c"|d',), ("a",), (None,)])
    fields_df = split_fields(lines_df, "data", {"first": 1, "third": 3}, sep="|")
    assert bag(fields_df, "first", "third") == {
        ("a", 'c"'): 1,
        ("a", ""): 1,
        (None, None): 1,
    }
