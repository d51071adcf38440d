"""Test column expressions against Python's parsers. Malformed inputs are synthetic."""

import csv
import io
import math
import random
import re
from datetime import date, datetime
from urllib.parse import parse_qsl

import pytest
from pyspark.sql.functions import array, col, lit, transform

from parcelval.functions.aggregates import correlation, error_metrics, linear_fit
from parcelval.functions.cells import MISSING_MARKERS, null_if_missing, parse_number
from parcelval.functions.csv_text import split_csv_fields, split_csv_records, unquote
from parcelval.functions.periods import hour_start, month_start
from parcelval.functions.prices import quote_prices
from parcelval.functions.rounding import round_exact, round_mean
from parcelval.functions.url_query import has_no_parameters, get_query_parameter
from parcelval.sources.tables import create_local_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"v {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def random_strings(tokens, count, max_tokens):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_parse_number_accepts_decimal_strings(apply):
    cases = {
        "12": 12,
        "+012": 12,
        "-.5": -0.5,
        "5.": 5,
        "1E3": 1000,
        " \t1.2e2\r\n": 120,
    }
    assert apply(parse_number(col("v")), cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(apply):
    invalid = [None, "", " ", "1,5", "12d", "12f", "1_000", "0x1p3", "90 m2", "1e", "."]
    invalid += ["NaN", "inf", "-Infinity", "1e999", "-1e999", "9" * 400]
    invalid += ["１２", "1２3", "12\xa0", "12\x85", "\x0012"]
    assert apply(parse_number(col("v")), invalid) == [None] * len(invalid)


def test_parse_number_matches_decimal_grammar(apply):
    texts = random_strings([*"0112599..eE+- \t\x0b\x01dfxp_,"], 20_000, 6)
    pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", re.ASCII | re.IGNORECASE
    )
    expected = [
        float(t) if pattern.fullmatch(t) and math.isfinite(float(t)) else None
        for t in texts
    ]
    assert apply(parse_number(col("v")), texts) == expected


def test_null_if_missing_requires_exact_marker_match(apply):
    near_misses = [" NA", "na", "NONE", " ", "-"]
    actual = apply(null_if_missing(col("v")), [*MISSING_MARKERS, *near_misses])
    assert actual == [None] * len(MISSING_MARKERS) + near_misses


@pytest.mark.parametrize("digits", [1, 2, 3, 6])
def test_round_exact_matches_python_round(apply, digits):
    rng = random.Random(digits)
    values = [step * 5 / 10 ** (digits + 1) for step in range(-2000, 8000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 20) for _ in range(5000)]
    values += [7.25, 7.35, 7.45, 30.125, 2.675, 1e308, -1e308, 5e-324, math.inf]
    assert apply(round_exact("v", digits), values, "double") == [
        round(v, digits) for v in values
    ]


def test_round_exact_preserves_null_and_normalizes_negative_zero(apply):
    assert repr(apply(round_exact("v", 2), [None, -0.001], "double")) == "[None, 0.0]"


def test_round_mean_ignores_floating_point_error_at_ties(apply):
    means = [133.565 - 1e-13, 133.565 + 1e-13, 133.575, 133.565001]
    assert apply(round_mean(col("v"), 2), means, "double") == [
        133.56,
        133.56,
        133.58,
        133.57,
    ]


def split_csv():
    return transform(
        split_csv_records(col("v")),
        lambda record: transform(split_csv_fields(record), unquote),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(apply, line_end, quoting):
    fields = random_strings(
        ['"', '"', ",", "\n", "\r", "\r\n", " ", "\\", "a", "ệ", "😀"], 3000, 5
    )
    rows = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    assert apply(split_csv(), [buffer.getvalue(), "\ufeff" + buffer.getvalue()]) == [
        rows,
        rows,
    ]


def test_csv_edge_cases(apply):
    cases = {
        "": [],
        "\ufeff": [],
        "\n\r\na,b\n\n\r\nc": [["a", "b"], ["c"]],
        ' \n,\n""\n': [[" "], ["", ""], [""]],
        '5" pipe,a\n6" pipe,b': [['5" pipe', "a"], ['6" pipe', "b"]],
        'a,"never closed\nb': [["a", '"never closed'], ["b"]],
    }
    assert apply(split_csv(), cases) == list(cases.values())


def test_long_csv_field_is_not_truncated(apply):
    field = 'a "b",\n' * 50_000
    assert apply(split_csv(), ['1,"' + field.replace('"', '""') + '"']) == [
        [["1", field]]
    ]


def test_query_parsing_matches_parse_qsl(apply):
    names = [
        "&a_b=",
        "&a_b",
        "a_b=",
        "&a%5Fb=",
        "&%61%5fb",
        "&A_B=",
        "&xa_b=",
        "&a_bx=",
    ]
    escapes = [
        "%",
        "%2",
        "%zz",
        "%+1",
        "%25",
        "%26",
        "%3D",
        "%2B",
        "%C3",
        "%A2",
        "%e1%ba",
        "%80",
    ]
    escapes += ["%ED", "%ED%A0%80", "%F0%9F", "%F4%90", "%E0%80", "%C0", "%FF", "%00"]
    literals = ["&", "&", "=", "+", "1", "é", "\n", ";"]
    queries = random_strings(names + literals, 3000, 6) + random_strings(
        names[:1] * 6 + escapes + literals, 9000, 8
    )
    parsed = [dict(parse_qsl(query, keep_blank_values=True)) for query in queries]
    assert apply(get_query_parameter(col("v"), "a_b"), queries) == [
        params.get("a_b") for params in parsed
    ]
    assert apply(has_no_parameters(col("v")), queries) == [
        not params for params in parsed
    ]


def test_null_query_has_no_parameters(apply):
    assert apply(get_query_parameter(col("v"), "a"), [None]) == [None]
    assert apply(has_no_parameters(col("v")), [None]) == [True]


def test_timestamp_truncation_ignores_session_timezone_dst(apply):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 1, 31, 23, 59, 59, 999_999),
    ]
    expected_hours = [datetime(2026, 3, 8, 2), datetime(2026, 1, 31, 23)]
    assert apply(hour_start("v"), timestamps, "timestamp_ntz") == expected_hours
    assert apply(month_start("v"), timestamps, "timestamp_ntz") == [
        date(2026, 3, 1),
        date(2026, 1, 1),
    ]


def test_quote_prices_clamps_to_zero_and_preserves_null(apply):
    prices = array(*quote_prices(col("v"), lit(100.0)).values())
    assert apply(prices, [-3.0, 45.0, None], "double") == [
        [0, 0, 0],
        [45, 4500, 4.5],
        [None] * 3,
    ]


def test_error_metrics(spark):
    df = create_local_dataframe(spark, [(1, 1), (2, 2), (3, 5)], "y double, p double")
    expected = (2 / 3, 4 / 3, math.sqrt(4 / 3), -1)
    assert df.agg(*error_metrics("y", "p")).first() == pytest.approx(expected)
    assert df.limit(0).agg(*error_metrics("y", "p")).first() == (None,) * 4


def test_constant_columns_are_detected_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "IF(id < 0, 0, 0.1D) AS same", "double(id) AS id"
    )
    actual = df.agg(
        correlation("same", "id").alias("r"),
        *linear_fit("id", "same"),
        *error_metrics("same", "id"),
    ).first()
    assert (actual.r, actual.slope, actual.intercept, actual.r2) == (0, None, None, 0)
