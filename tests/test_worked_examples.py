"""Test queries against results calculated by hand from the small panel dataset in ``builders``."""

from statistics import NormalDist

import pytest

from fuelstats.cli import discover_queries
from tests.builders import as_text, mpg_fields, make_panel, make_rating, write_table
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a query runner. History is the 2004-2005 panel plus model fern at 37 MPG in 2007."""
    data_dir = tmp_path_factory.mktemp("panel")
    fern_2007 = make_rating(
        "coupe", manufacturer="alder", model="fern", year=2007, **mpg_fields(37)
    )
    history = [*make_panel((2004, 2005)), fern_2007, make_rating(cty=None)]
    write_table(data_dir, "ratings_raw", map(as_text, make_panel()))
    write_table(
        data_dir,
        "rating_history",
        ({"config_id": n, **r} for n, r in enumerate(history)),
    )
    return lambda name, *args: discover_queries()[name](spark, str(data_dir), *args)


def test_analysis_preflight(run):
    assert sorted(collect_rows(run("analysis_preflight"))) == [
        ("rating_history", "paired_models", 1, True),
        ("rating_history", "qualifying_manufacturers", 2, True),
        ("rating_history", "two_years", 3, False),
        ("ratings_raw", "paired_models", 7, True),
        ("ratings_raw", "qualifying_manufacturers", 2, True),
        ("ratings_raw", "two_years", 2, True),
    ]


def test_band_transitions(run):
    assert sorted(collect_rows(run("band_transitions"))) == [
        ("Efficient", "Efficient", 1, 0.5),
        ("Efficient", "Moderate", 1, 0.5),
        ("High", "High", 2, 1.0),
        ("Low", "Low", 1, 0.5),
        ("Low", "Moderate", 1, 0.5),
        ("Moderate", "Efficient", 1, 1.0),
    ]


def test_city_weight_sensitivity(run):
    factors = {
        0: 1.35,
        25: 1 / (10 / 33 + 5 / 9),
        55: 1.0,
        75: 1 / (10 / 11 + 5 / 27),
        100: 0.825,
    }
    expected = [
        (percent, vehicle_class, mpg * factor, rank)
        for percent, factor in factors.items()
        for vehicle_class, mpg, rank in [
            ("coupe", 34, 1),
            ("van", 22, 2),
            ("truck", 14, 3),
        ]
    ]
    assert_same_rows(collect_rows(run("city_weight_sensitivity")), expected)


def test_class_drivetrain_intensity(run):
    rows = {row[:3]: row[3:] for row in collect_rows(run("class_drivetrain_intensity"))}
    for level in ("class_drv", "class", "drv", "all"):
        assert sum(metrics[0] for key, metrics in rows.items() if key[0] == level) == 26
    rwd_mean = (100 / 17 + 100 / 20 + 100 / 22 + 100 / 24) / 4
    expected = (
        4,
        rwd_mean,
        (100 / 20 + 100 / 22) / 2,
        rwd_mean / rows["all", None, None][1],
    )
    assert_same_rows(
        [rows["class_drv", "van", "r"], rows["drv", None, "r"]], [expected] * 2
    )
    assert rows["class", "van", None][2] == pytest.approx(100 / 22)
    assert rows["all", None, None][2:] == pytest.approx(((100 / 22 + 100 / 24) / 2, 1))


def test_consecutive_year_comparison_skips_year_gaps(run):
    pvalue = 2 * NormalDist(10.5, 22.625**0.5).cdf(3.5)
    expected = [(2005, 7, 2.0, 5, 1, 1, 3.5, pvalue)]
    assert_same_rows(collect_rows(run("consecutive_year_comparison")), expected)


def test_year_pair_changes(run):
    assert_same_rows(
        collect_rows(run("year_pair_changes")),
        [
            (2004, 2005, 7, 2.0, 5, 1, 1),
            (2004, 2007, 1, 5.0, 1, 0, 0),
            (2005, 2007, 1, 1.0, 1, 0, 0),
        ],
    )


def test_duplicate_removal_impact(run):
    assert_same_rows(
        collect_rows(run("duplicate_removal_impact")),
        [
            (1999, 14, 23.0, 21.0, 12, 298 / 12, 23.0),
            (2008, 12, 27.25, 25.0, 11, 300 / 11, 24.0),
        ],
    )


def test_efficiency_band_mix(run):
    counts = {2004: (6, 2, 2, 4), 2005: (2, 3, 4, 3), 2007: (0, 0, 0, 1)}
    expected = [
        (year, band, count, count / sum(band_counts))
        for year, band_counts in counts.items()
        for band, count in zip(
            ("Low", "Moderate", "Efficient", "High"), band_counts, strict=True
        )
    ]
    assert_same_rows(collect_rows(run("efficiency_band_mix")), expected)


def test_manufacturer_breadth(run):
    assert sorted(collect_rows(run("manufacturer_breadth"))) == [
        ("alder", 11, 4, "fern", 4 / 11, True),
        ("birch", 12, 3, "dune", 5 / 12, True),
        ("cedar", 3, 2, "glen", 2 / 3, False),
    ]


def test_manufacturer_rank_agreement(run):
    assert_same_rows(
        collect_rows(run("manufacturer_rank_agreement")),
        [
            ("alder", 27.0, 186 / 7, 1, 1, 0),
            ("birch", 17.0, (85 + 62 / 3) / 6, 2, 2, 0),
        ],
    )


def test_manufacturer_yearly_ranks(run):
    assert_same_rows(
        collect_rows(run("manufacturer_yearly_ranks")),
        [
            (2004, "alder", 4, 24.0, 1, None),
            (2004, "birch", 3, 14.0, 2, None),
            (2005, "alder", 3, 27.0, 1, 1),
            (2005, "birch", 3, 20.0, 2, 2),
            (2007, "alder", 1, 37.0, 1, None),
        ],
    )


def test_mpg_increase_counts_as_fuel_intensity_improvement(run):
    result_df = run("paired_change_by_metric").drop(
        "wilcoxon_statistic", "wilcoxon_pvalue"
    )
    changes = {
        "city": 1.65,
        "highway": 2.7,
        "combined": 2.0,
        "fuel_intensity": 100 / 36 - 100 / 32,
    }
    assert_same_rows(
        collect_rows(result_df),
        [(name, 7, value, 5, 1, 1) for name, value in changes.items()],
    )


def test_panel_balance(run):
    assert sorted(collect_rows(run("panel_balance"))) == [
        ("alder", 3, 1, 0, 7, 4, 1),
        ("birch", 3, 0, 0, 6, 6, 0),
        ("cedar", 1, 0, 1, 1, 2, 1),
    ]


def test_rating_outliers(spark, tmp_path):
    # These nine values have Q1 = 20 and Q3 = 24, so the IQR fences are 14 and 30.
    rows = [
        make_rating(**mpg_fields(mpg)) for mpg in (13, 14, 20, 21, 22, 23, 24, 30, 31)
    ]
    rows += [make_rating("van")] * 3 + [make_rating(None, **mpg_fields(70))]
    write_table(
        tmp_path, "rating_history", ({"config_id": n, **r} for n, r in enumerate(rows))
    )
    assert_same_rows(
        collect_rows(discover_queries()["rating_outliers"](spark, str(tmp_path))),
        [
            (0, 2008, "wagon", 13.0, 14.0, 30.0, "low"),
            (8, 2008, "wagon", 31.0, 14.0, 30.0, "high"),
        ],
    )


def test_model_spelling_audit(spark, tmp_path):
    names = [
        ("\u00c9lan", 1999),
        ("\u00c9lan", 1999),
        ("e\u0301lan\u200b", 2008),
        ("elan", 2008),
    ]
    write_table(
        tmp_path,
        "ratings_raw",
        (as_text(make_rating(model=m, year=y)) for m, y in names),
    )
    result_df = discover_queries()["model_spelling_audit"](spark, str(tmp_path))
    assert sorted(
        collect_rows(result_df.drop("manufacturer", "usual_manufacturer"))
    ) == [
        ("e\u0301lan\u200b", 1, 2, "\u00c9lan", True),
        ("\u00c9lan", 2, 2, "\u00c9lan", True),
    ]


def test_clean_typed_ratings_writes_data_quality_counts(spark, run, tmp_path):
    assert run("clean_typed_ratings", str(tmp_path)).count() == 27
    assert collect_rows(spark.read.parquet(str(tmp_path / "data_quality"))) == [
        (28, 27, 0, 1, 29)
    ]


def test_scatter_points_are_partitioned_by_year(spark, run, tmp_path):
    run("displacement_highway_points", str(tmp_path))
    partition_dirs = (tmp_path / "charts" / "scatter").glob("*/")
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in partition_dirs
    }
    assert row_counts == {"year=1999": 14, "year=2008": 12}
