"""Test column expressions against Python reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fuelstats.functions import cells, draws, economy, numeric
from fuelstats.sources.literal import literal_table
from tests.brute_force import ks_distance, read_cell

NUMERIC_FUZZ_ALPHABET = "0123456789+-.eEdfxp_, \t\x0b\x00\x1f\uff12"
WHITESPACE_FUZZ_ALPHABET = "aN~!\u00e9\x00\u200b\U0001f697" + cells.WHITE_SPACE

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="double"):
    df = literal_table(spark, [[value] for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@few_examples
@given(texts=st.lists(st.text(NUMERIC_FUZZ_ALPHABET, max_size=6), min_size=150))
def test_parse_number_matches_decimal_grammar(spark, texts):
    assert evaluate(spark, cells.parse_number("x"), texts, "string") == [
        read_cell("cty", text) for text in texts
    ]


@few_examples
@given(texts=st.lists(st.text(WHITESPACE_FUZZ_ALPHABET, max_size=4), min_size=150))
def test_strip_whitespace_matches_python_strip(spark, texts):
    assert evaluate(spark, cells.strip_whitespace("x"), texts, "string") == [
        t.strip() for t in texts
    ]


def test_parse_number_rejects_formats_only_cast_accepts(spark):
    texts = [
        "20d",
        "4f",
        "0x1p4",
        "+0x1p4",
        "Infinity",
        "inf",
        "NaN",
        "\x0020",
        "20\x1f",
        None,
    ]
    assert evaluate(spark, cells.parse_number("x"), texts, "string") == [None] * len(
        texts
    )


def test_null_tokens_require_exact_match(spark):
    texts = [*cells.NULL_TOKENS, " NA", "na", " "]
    expected = [None] * 19 + ["NA", "na", ""]
    assert (
        evaluate(spark, cells.strip_whitespace("x", null_tokens=True), texts, "string")
        == expected
    )


def test_efficiency_band_upper_bounds_are_inclusive(spark):
    mpg = [0.0, 18.0, math.nextafter(18, 19), 23.0, 28.0, 28.01, -1.0, None]
    bands = ["Low", "Low", "Moderate", "Moderate", "Efficient", "High", None, None]
    assert evaluate(spark, economy.efficiency_band(col("x")), mpg) == bands


def test_rounding_detects_ties_despite_floating_point_error(spark):
    values = [
        1.005,
        1.015,
        1.005 - 5e-10,
        1.005 + 5e-10,
        1.005 - 1e-8,
        1.005 + 1e-8,
        -1.005,
    ]
    half_up = evaluate(spark, numeric.round_half_up(col("x")), values)
    half_even = evaluate(spark, numeric.round_half_even(col("x")), values)
    assert half_up == [1.01, 1.02, 1.01, 1.01, 1.0, 1.01, -1.01]
    assert half_even == [1.0, 1.02, 1.0, 1.0, 1.0, 1.01, -1.0]


def test_normal_pvalue_preserves_precision_in_extreme_tail(spark):
    z_scores = [*np.linspace(-6, 6, 241).tolist(), 1e-9, 12.0, 25.0, 37.0, 1e6]
    pvalues = evaluate(
        spark, numeric.two_sided_normal_pvalue(col("x")), [*z_scores, None]
    )
    assert pvalues.pop() is None
    assert pvalues == pytest.approx(
        [math.erfc(abs(z) / 2**0.5) for z in z_scores], rel=1e-12, abs=0
    )


@pytest.mark.parametrize(("a", "b"), [(1, 1), (2, 3), (5 * 10**10, 5 * 10**10 + 1)])
def test_beta_samples_match_numpy_distribution(spark, a, b):
    samples = (
        spark.range(20_000).select(draws.beta(col("id"), lit(a), lit(b))).toArrow()
    )
    expected = np.random.default_rng(0).beta(a, b, 200_000)
    assert ks_distance(samples[0].to_numpy(), expected) < 0.015


def test_with_beta_matches_beta_expression(spark):
    key = col("id")
    a = col("id") % 3 + 1
    b = col("id") % 5 + 1
    samples_df = draws.with_beta(spark.range(5_000), "draw", key, a, b)
    assert samples_df.filter(col("draw") == draws.beta(key, a, b)).count() == 5_000


def test_strip_whitespace_skips_trim_for_unpadded_strings(spark, monkeypatch):
    boundary_chars = [
        *cells.WHITE_SPACE,
        "!",
        "~",
        "\x00",
        "\x7f",
        "\u00e9",
        "\u200b",
        "",
    ]
    texts = [
        f"{prefix}a{suffix}" for prefix in boundary_chars for suffix in boundary_chars
    ]
    assert evaluate(spark, cells.strip_whitespace("x"), texts, "string") == [
        t.strip() for t in texts
    ]
    monkeypatch.setattr(cells, "_WHITE_SPACE_SQL", " a")
    assert evaluate(spark, cells.strip_whitespace("x"), ["aba", "aba "], "string") == [
        "aba",
        "b",
    ]
