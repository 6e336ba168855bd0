"""Tests for column expressions on synthetic valid and malformed input."""

import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacklewise.functions import draws, football, parsing
from tacklewise.session import create_report_df


def evaluate(spark, expression, values, type_name="string"):
    df = create_report_df(spark, enumerate(values), f"position int, value {type_name}")
    rows = df.repartition(2).select("position", expression("value")).collect()
    return [result for _, result in sorted(rows)]


def assert_expression_results(spark, expression, cases, type_name="string"):
    assert evaluate(spark, expression, cases, type_name) == pytest.approx(
        list(cases.values())
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request, configure):
    configure({"spark.sql.ansi.enabled": request.param})
    return spark


def test_parses_numeric_strings(any_mode):
    valid = {
        "12.5": 12.5,
        " -4. ": -4.0,
        "+.5": 0.5,
        "1E1": 10.0,
        "1e308": 1e308,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "1-2",
        ".",
        "e",
        "١",
    ]
    assert_expression_results(any_mode, parsing.number, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.+-eE dfx", max_size=6), min_size=200, max_size=400))
def test_numeric_parsing_follows_decimal_grammar(spark, texts):
    def parse_decimal(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert evaluate(spark, parsing.number, texts) == [
        parse_decimal(text) for text in texts
    ]


def test_finite_numbers_keep_their_exact_value(any_mode):
    finite_values = [0.1, -7.25, 5e-324, 1.7976931348623157e308, 0.0]
    values = [*finite_values, math.nan, math.inf, -math.inf, None]
    assert evaluate(any_mode, parsing.finite, values, "double") == [
        *finite_values,
        None,
        None,
        None,
        None,
    ]


def test_parses_integer_fields(any_mode):
    cases = {"7": 7, "-7": -7} | dict.fromkeys(
        [None, "", "NA", "??", "1.5", "3000000000"]
    )
    assert_expression_results(
        any_mode, lambda column: parsing.parse_csv_field(column, "int"), cases
    )


def test_converts_height_to_cm(any_mode):
    invalid = [None, "", "NA", "74", "6-", "6-2-1", " 6-2", "6-2\n", "123-1"]
    assert_expression_results(
        any_mode,
        football.height_cm,
        {"6-4": 193.04, "05-11": 180.34} | dict.fromkeys(invalid),
    )


def test_converts_weight_to_kg(any_mode):
    assert_expression_results(
        any_mode, football.weight_kg, {200: 90.7184, 0: None, None: None}, "int"
    )


def test_computes_age_from_birth_date(any_mode):
    invalid = [
        None,
        "NA",
        "03/04/1990",
        "1990-02-30",
        "1991-02-29",
        "1990-2-3",
        "1990-02-03 ",
    ]
    assert_expression_results(
        any_mode,
        football.age,
        {"1995-07-01": 29, "1992-02-29": 32} | dict.fromkeys(invalid),
    )


def test_converts_game_clock_to_seconds(any_mode):
    valid = {
        "15:00": 900,
        "07:05": 425,
        "7:05": 425,
        "12:08:00": 728,
        "99:99": 6039,
        "1:2:x": 62,
    }
    invalid = [None, "", "7.41", "7:", ":30", " 7:05", "12345:1"]
    assert_expression_results(
        any_mode, football.clock_seconds, valid | dict.fromkeys(invalid)
    )


def test_extracts_week_from_file_name_suffix(any_mode):
    weeks = {"tracking_week_3.csv": 3, "a/week_03.csv": 3, "week_13.csv": 13}
    weeks |= dict.fromkeys(["week_123.csv", "week_3.csv.gz", "week_.csv", "Week_3.csv"])
    assert_expression_results(any_mode, football.file_week, weeks)
    is_week_3 = evaluate(
        any_mode, lambda name: football.is_file_in_weeks([3], name), weeks
    )
    assert is_week_3 == [week == 3 for week in weeks.values()]


def test_made_tackle_takes_precedence_over_missed_tackle(spark):
    cases = {
        (1, 1): 1,
        (1, None): 1,
        (0, 1): 0,
        (None, 1): 0,
        (0, 0): None,
        (None, None): None,
    }
    flags_df = create_report_df(spark, cases, "tackle int, missed_tackle int")
    assert [row[0] for row in flags_df.select(football.tackle_class()).collect()] == [
        *cases.values()
    ]


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    df = spark.range(100_000).withColumn("draw", draws.uniform(["id"], seed=1))
    counts = (
        df.select(draws.poisson_from_uniform("draw", mean))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.03)


def test_uniform_samples_with_different_seeds_are_uncorrelated(spark):
    samples_df = spark.range(100_000).select(
        *[draws.uniform(["id"], seed) for seed in (37, 42)]
    )
    first, second = (column.to_numpy() for column in samples_df.toArrow().columns)
    assert 0 <= first.min() and first.max() < 1
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.015


def test_md5_bucket_matches_hashlib(spark):
    [(bucket,)] = spark.range(1).select(draws.md5_bucket(["12", "345"])).collect()
    assert bucket == int(hashlib.md5(b"12:345").hexdigest()[:8], 16) % 100
