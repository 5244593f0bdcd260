"""Tests for column expressions. The malformed numbers and records are synthetic test data."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, when

from tallyweave.functions import aggregates, numbers, text, vectors
from tallyweave.functions.csv import is_record, record_fields
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows


def evaluate(spark, data_type, values, expression):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def assert_expression_results(spark, data_type, cases, expression):
    assert evaluate(spark, data_type, cases, expression) == list(cases.values())


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    valid_cases = {
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E+2": 100.0,
        " \t4\t ": 4.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "85d",
        "0x1p3",
        "1,250",
        "\xa04",
        "4\n",
        "٣",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
        numbers.parse_decimal("x"),
    )
    assert_expression_results(
        spark,
        "string",
        {"4": 4.0, " 4": None},
        numbers.parse_decimal("x", padded=False),
    )


def test_parse_bigint_accepts_only_64_bit_integers(spark):
    cases = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 1": None,
        "1.0": None,
        "1L": None,
    }
    assert_expression_results(spark, "string", cases, numbers.parse_bigint("x"))


def test_parse_boolean_accepts_only_true_and_false(spark):
    cases = {"TRUE": True, "false": False, "t": None, "1": None, "true ": None}
    assert_expression_results(spark, "string", cases, numbers.parse_boolean("x"))


def test_is_record_distinguishes_malformed_quoting_from_wrong_field_count(spark):
    cases = {
        "a,b,c": True,
        "": True,
        '"a': False,
        'a"b': False,
        '"a"b': False,
        ' "a"': False,
    }
    assert_expression_results(spark, "string", cases, is_record("x"))
    assert_expression_results(
        spark,
        "string",
        {'"a,b",c': True, ",": True, "a": False, "a,b,": False},
        is_record("x", 2),
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\U0001f3b5', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=20,
    )
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(spark, "string", lines, when(is_record("x"), record_fields("x")))
        == records
    )


def test_very_long_fields_are_not_truncated(spark):
    line = '"' + 'word, ""quoted"" ' * 50_000 + '",5'
    [fields] = evaluate(
        spark, "string", [line], when(is_record("x", 2), record_fields("x"))
    )
    assert fields == ['word, "quoted" ' * 50_000, "5"]


def test_ascii_and_unicode_tokenization(spark):
    sample = "Check-in  CAFÉ\nroom 2"
    assert_expression_results(
        spark,
        "string",
        {sample: ["checkin", "cafroom", "2"], "!!!": [], None: []},
        text.tokenize_ascii("x"),
    )
    assert_expression_results(
        spark,
        "string",
        {sample: ["check", "in", "café", "room", "2"], None: []},
        text.tokenize_unicode("x"),
    )


def test_split_tags_preserves_duplicates_and_optionally_trims_spaces(spark):
    assert_expression_results(
        spark,
        "string",
        {"a; a;; ;a": ["a", " a", " ", "a"], "": [], None: None},
        text.split_tags("x"),
    )
    assert_expression_results(
        spark,
        "string",
        {"a| a|| |\tb": ["a", "a", "\tb"]},
        text.split_tags("x", "|", trim=True),
    )


def test_vector_status(spark):
    values = [
        None,
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [0.0, -0.0],
        [0.0, -1.0],
    ]
    expected = [
        "missing",
        "wrong_dim",
        "not_finite",
        "not_finite",
        "not_finite",
        "zero",
        "ok",
    ]
    for data_type in ("array<float>", "array<double>"):
        assert (
            evaluate(spark, data_type, values, vectors.vector_status("x", 2))
            == expected
        )
        assert evaluate(
            spark, data_type, values, vectors.is_finite_nonzero_vector("x", 2)
        ) == [status == "ok" for status in expected]


def test_distances(spark):
    pairs = [
        ([1, 0], [3, 4]),
        ([3, 4], [1, 0]),
        ([0, 0], [3, 4]),
        ([0.1, 0.7], [0.3, 2.1]),
    ]
    distances_df = create_small_dataframe(
        spark, pairs, "a array<double>, b array<double>"
    ).select(
        vectors.dot("a", "b"),
        vectors.dot("a", "b", 2),
        vectors.cosine_distance("a", "b"),
        vectors.scaled_distance("a", "b"),
    )
    assert_same_rows(
        distances_df,
        [
            (3.0, 3.0, 0.4, -14.0),
            (3.0, 3.0, 0.4, 0.4),
            (0.0, 0.0, 1.0, 1.0),
            (1.5, 1.5, 0.0, -3.5),
        ],
    )
    [hamming_distance] = evaluate(
        spark,
        "array<int>",
        [[1, 1, -1]],
        vectors.normalized_hamming_distance("x", lit([1, -1, 1])),
    )
    assert hamming_distance == pytest.approx(2 / 3)


def test_weighted_mean_and_rmse_skip_rows_with_nulls(spark):
    df = create_small_dataframe(
        spark, [(5, 0.8), (2, 0.4), (None, 9.0), (9, None)], "value int, weight double"
    )
    result_df = df.agg(
        aggregates.weighted_mean("value", "weight"), aggregates.rmse("value", "weight")
    )
    assert_same_rows(result_df, [(4.0, math.sqrt((4.2**2 + 1.6**2) / 2))])
