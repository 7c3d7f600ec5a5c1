"""Test validation, derived measures and data quality metrics."""

import math

import pytest

from fuelstats.errors import InputError
from fuelstats.operators import cleaning, quality
from fuelstats.schema import CLEAN_COLUMNS, CLEAN_TYPES, FUEL_INTENSITY, VALID_RANGES
from tests.builders import (
    make_edge_case_tables,
    make_rating,
    make_raw_df,
    table,
    make_vehicles_df,
)
from tests.compare import assert_same_rows, collect_rows


def counters(spark, rows) -> dict:
    return quality.data_quality(make_raw_df(spark, rows)).first().asDict()


def test_combined_mpg_is_a_harmonic_mean(spark):
    clean_df = make_vehicles_df(spark, [make_rating(cty=11, hwy=18)])
    (row,) = clean_df.collect()
    assert dict(clean_df.dtypes) == CLEAN_TYPES
    assert row["combined_mpg"] == pytest.approx(40 / 3)
    assert row[FUEL_INTENSITY] == pytest.approx(7.5)
    assert row["efficiency_band"] == "Low"


def test_boundary_rating_is_assigned_to_lower_band(spark):
    rows = [
        make_rating(cty=cty, hwy=hwy) for cty, hwy in [(18, 18), (23, 23), (22, 42)]
    ]
    bands_df = make_vehicles_df(spark, rows).select("combined_mpg", "efficiency_band")
    assert collect_rows(bands_df) == [
        (18.0, "Low"),
        (23.0, "Moderate"),
        (28.0, "Efficient"),
    ]


def test_schema_check_is_case_sensitive_and_lists_all_missing_columns(spark):
    invalid_df = (
        make_raw_df(spark, [make_rating()]).drop("hwy").withColumnRenamed("cty", "CTY")
    )
    with pytest.raises(InputError, match="columns: cty, hwy$"):
        cleaning.clean(invalid_df)


def test_valid_range_bounds_are_inclusive(spark):
    boundary_rows = [
        make_rating(**{name: bound})
        for name, bounds in VALID_RANGES.items()
        for bound in bounds
    ]
    out_of_range_rows = [
        make_rating(**{name: math.nextafter(bound, direction)})
        for name, bounds in VALID_RANGES.items()
        for bound, direction in zip(bounds, (-math.inf, math.inf), strict=True)
    ]
    assert make_vehicles_df(spark, boundary_rows).count() == len(boundary_rows)
    assert make_vehicles_df(spark, out_of_range_rows).isEmpty()


def test_year_and_cylinders_are_truncated_after_validation(spark):
    rows = [
        make_rating(year="2008.9", cyl="4.5", cty="20.5"),
        make_rating(year="2030.5"),
    ]
    assert collect_rows(make_vehicles_df(spark, rows).select("year", "cyl", "cty")) == [
        (2008, 4, 20.5)
    ]


def test_duplicate_ratings_are_kept_and_reported(spark):
    rows = [make_rating(), make_rating(manufacturer="\ttessaly\u2003", cty="1.1e1")]
    metrics = counters(spark, rows)
    assert (metrics["rows_clean"], metrics["duplicate_rows_detected"]) == (2, 1)


def test_distinguishes_missing_from_unparsable_values(spark):
    rows = [
        make_rating(hwy=None),
        make_rating(hwy="NA"),
        make_rating(hwy="abc"),
        make_rating(model=" NA"),
    ]
    assert counters(spark, rows) == {
        "rows_raw": 4,
        "rows_clean": 1,
        "duplicate_rows_detected": 2,
        "invalid_rows_removed": 3,
        "null_cells_raw": 2,
    }


def test_extra_columns_are_preserved_and_included_in_metrics(spark):
    rows = [{"lab.`id`": lab, **make_rating()} for lab in (" one ", "two", "NA")]
    clean_df = make_vehicles_df(spark, rows)
    assert clean_df.columns == [*CLEAN_COLUMNS, "lab.`id`"]
    assert [row[-1] for row in clean_df.collect()] == [" one ", "two", None]
    metrics = counters(spark, rows)
    assert (metrics["duplicate_rows_detected"], metrics["null_cells_raw"]) == (0, 1)


@pytest.mark.parametrize(
    "name", ["Combined_MPG", "YEAR", "_weight", "_number_cty", "_null_cells"]
)
def test_extra_column_name_collision_raises_error(spark, name):
    with pytest.raises(InputError, match=f"{name} .* rename it"):
        counters(spark, [make_rating(**{name: "1200"})])


def test_empty_input_returns_zero_counts(spark):
    assert set(counters(spark, []).values()) == {0}
    profile = collect_rows(
        quality.profile_columns(make_raw_df(spark, [])).drop("column_name")
    )
    assert profile == [(0,) * 6] * 11


def test_rejected_rows_keep_raw_values_and_list_all_reasons(spark):
    rows = [make_rating(), make_rating(model=" x ", displ="N/A", cty=" ", hwy="101")]
    rejected_df = cleaning.get_rejected_rows(make_raw_df(spark, rows)).select(
        "model", "displ", "reasons"
    )
    assert collect_rows(rejected_df) == [
        (" x ", "N/A", "displ:missing,cty:unparsable,hwy:out_of_range")
    ]


def test_typed_tables_keep_null_tokens_and_treat_nan_as_missing(spark):
    typed_df = table(
        spark, "rating_history", [make_rating(model="NA"), make_rating(cty=math.nan)]
    )
    assert collect_rows(
        cleaning.clean(typed_df, null_tokens=False).select("model")
    ) == [("NA",)]
    assert collect_rows(
        cleaning.get_rejected_rows(typed_df, False).select("reasons")
    ) == [("cty:missing",)]


def test_cleaning_is_idempotent(spark):
    typed_df = table(spark, "rating_history", make_edge_case_tables()["rating_history"])
    clean_df = cleaning.clean(typed_df, null_tokens=False)
    assert_same_rows(
        collect_rows(cleaning.clean(clean_df, null_tokens=False)),
        collect_rows(clean_df),
    )
