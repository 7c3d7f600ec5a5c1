"""Test regression fits, year effects, clustering, ML models and sketches against exact results."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, least, lit, when

from fuelstats.analysis import engine_size, history, learning, sketches
from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.operators.cleaning import clean
from fuelstats.operators.kmeans import refine_clusters
from fuelstats.queries import inputs, rankings, trends
from fuelstats.schema import MODEL, MODEL_YEAR, RATING_COLUMNS
from tests.brute_force import ks_distance, is_multiset_subset
from tests.builders import make_rating, table, make_vehicles_df
from tests.compare import assert_same_rows, collect_rows, run_plain_sql

_rng = random.Random(11)
POINTS = {
    2000: [(x / 10, 45 - x / 2 + _rng.choice([0, 1.5, -2, 30])) for x in range(10, 60)],
    2001: [(x, 50 - 3.3 * x) for x in (1.1, 2.2, 2.2, 4.7, 9.9)],
    2002: [(1, 40), (2, 30), (3, 20), (4, 10)] * 20 + [(10, 100)],
    2003: [(1.0, 20.1), (2.0, 20.1), (3.0, 20.1)],
    2004: [(2.1, 20), (2.1, 30), (2.1, 35)],
    2005: [(2.0, 10), (2.0, 90), (2.0000001, 20), (2.0000001, 95)],
}


@pytest.fixture
def scattered(spark):
    rows = [
        make_rating(year=year, displ=x, hwy=y)
        for year, xy in POINTS.items()
        for x, y in xy
    ]
    return make_vehicles_df(spark, rows)


def make_typed_vehicles_df(spark, rows):
    rows_with_ids = [
        {"config_id": config_id, **row} for config_id, row in enumerate(rows)
    ]
    return clean(table(spark, "rating_history", rows_with_ids), null_tokens=False)


def read_clean_history(data_dir) -> pd.DataFrame:
    return run_plain_sql("clean_typed_ratings", data_dir).to_pandas()


def least_absolute_error(x, y):
    """Return the minimum mean absolute error of any linear fit.

    At least one optimal line passes through two of the points, so pairwise slopes suffice.
    """
    slopes = {
        (d - b) / (c - a)
        for (a, b), (c, d) in combinations(set(zip(x, y)), 2)
        if a != c
    }
    return min(np.abs(y - s * x - np.median(y - s * x)).mean() for s in slopes)


def assert_optimal_fit(fit, x, y):
    mae = np.abs(y - fit["intercept"] - fit["slope"] * x).mean()
    assert fit["observations"] == len(x)
    assert fit["mean_absolute_error"] == pytest.approx(mae, rel=1e-7, abs=1e-10)
    assert mae <= least_absolute_error(x, y) * 1.0002 + 1e-9


def test_median_regression_minimizes_absolute_error(scattered):
    fits = engine_size.fit_median_regression(scattered).collect()
    assert [fit["year"] for fit in fits] == [2000, 2001, 2002, 2003, 2005]
    for fit in fits:
        assert_optimal_fit(fit, *np.array(POINTS[fit["year"]]).T)


def test_median_regression_on_edge_case_tables(spark, awkward_dir):
    year_groups = (
        run_plain_sql("clean_vehicles", awkward_dir).to_pandas().groupby("year")
    )
    fits = rankings.median_displacement_fit(spark, awkward_dir).collect()
    for fit, (_, year_pdf) in zip(fits, year_groups, strict=True):
        assert_optimal_fit(
            fit, year_pdf["displ"].to_numpy(), year_pdf["hwy"].to_numpy()
        )


def test_correlation_handles_constant_and_collinear_points(scattered):
    actual = {
        row["year"]: row[2:]
        for row in engine_size.compute_correlation_and_fit(scattered).collect()
    }
    assert actual[2001] == pytest.approx((-1, -1, -3.3, 50))
    assert actual[2003] == (None, None, 0, 20.1)
    assert actual[2004] == (None,) * 4


def test_scatter_sample_preserves_distribution_per_year(spark, sample_dir):
    population = run_plain_sql("displacement_highway_points", sample_dir)
    sample = rankings.scatter_sample(spark, sample_dir).toArrow()
    assert is_multiset_subset(collect_rows(sample), collect_rows(population))
    for year, year_pdf in population.to_pandas().groupby("year"):
        sample_pdf = sample.to_pandas().query(f"year == {year}")
        assert len(sample_pdf) == min(2_000, len(year_pdf))
        assert all(
            ks_distance(sample_pdf[c], year_pdf[c]) < 0.04 for c in ("displ", "hwy")
        )


def test_year_effects_match_dummy_variable_regression(spark, awkward_dir):
    medians = (
        read_clean_history(awkward_dir)
        .groupby(list(MODEL_YEAR))["combined_mpg"]
        .median()
    )
    pdf = medians.reset_index()
    year_dummies = pd.get_dummies(pdf["year"])
    design = np.hstack(
        [year_dummies, pd.get_dummies(pdf.groupby(list(MODEL)).ngroup())]
    ).astype(float)
    effects = np.linalg.lstsq(design, np.log(medians.to_numpy()))[0][
        : year_dummies.shape[1]
    ]
    index = 100 * np.exp(effects - effects[year_dummies.sum().argmax()])
    expected = zip(year_dummies.columns, year_dummies.sum(), index, strict=True)
    assert_same_rows(trends.model_year_effects(spark, awkward_dir).collect(), expected)


def test_years_disconnected_from_base_year_have_null_index(spark):
    mpg = [("a", 2000, 20), ("a", 2001, 22), ("b", 2001, 30), ("b", 2002, 33)]
    mpg += [("c", 2010, 10), ("c", 2011, 12), ("d", 2011, 12)]
    rows = [
        make_rating(model=model, year=year, cty=value, hwy=value)
        for model, year, value in mpg
    ]
    index_df = history.fit_model_year_effects(
        compute_model_year_mpg(make_vehicles_df(spark, rows))
    )
    expected = [(2000, 1, 100 / 1.1), (2001, 2, 100.0), (2002, 1, 110.0)]
    assert_same_rows(index_df.collect(), [*expected, (2010, 1, None), (2011, 2, None)])


def test_clusters_are_converged_ordered_and_no_worse_than_efficiency_bands(
    spark, awkward_dir
):
    features = ["displ", "cty", "hwy"]
    model_years = read_clean_history(awkward_dir).groupby(list(MODEL_YEAR))
    medians = model_years[[*features, "combined_mpg"]].median()
    points = (medians[features] - medians[features].mean()) / medians[features].std()
    clusters_pdf = trends.efficiency_clusters(spark, awkward_dir).toPandas()
    segments = clusters_pdf.set_index(list(MODEL_YEAR))["segment"].loc[medians.index]

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(segments).mean()
    min_sq_dists = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert len(clusters_pdf) == len(medians)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids["hwy"].is_monotonic_increasing
    assert min_sq_dists.sum() >= 0.998 * compute_inertia(segments)
    assert compute_inertia(segments) <= compute_inertia(
        np.searchsorted([18, 23, 28], medians["combined_mpg"])
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_up_to_k_distinct_points_in_one_band_get_separate_clusters(spark, distinct):
    rows = [
        make_rating(model=f"{i}{c}", hwy=30.1 + i / 10)
        for i in range(distinct)
        for c in "abc"
    ]
    segments_df = learning.cluster_by_efficiency(make_vehicles_df(spark, rows)).select(
        "model", "segment"
    )
    assert dict(segments_df.collect()) == {
        row["model"]: int(row["model"][0]) + 1 for row in rows
    }


def test_kmeans_iterates_until_convergence(spark):
    # Initialize all four clusters at one end of a line so the boundaries converge slowly.
    points_df = spark.range(400, numPartitions=1).select(
        col("id").cast("double").alias("x")
    )
    cluster_col = refine_clusters(
        points_df, ["x"], least("x", lit(3)), k=4, tolerance=1e-9
    )
    pdf = points_df.select("x", cluster_col.alias("cluster")).toPandas()
    centroids = pdf.groupby("cluster")["x"].mean()
    assigned_dists = (pdf["x"] - pdf["cluster"].map(centroids)).abs()
    assert len(centroids) == 4
    assert (
        assigned_dists
        <= np.abs(pdf[["x"]].to_numpy() - centroids.to_numpy()).min(axis=1)
    ).all()


def test_highway_prediction_beats_linear_baseline_on_holdout(spark, sample_dir):
    pdf = read_clean_history(sample_dir)
    holdout_pdf = pdf[pdf["config_id"] % 5 == 0]
    train_pdf = pdf[pdf["config_id"] % 5 != 0]
    baseline = np.polyval(
        np.polyfit(train_pdf["displ"], train_pdf["hwy"], 1), holdout_pdf["displ"]
    )
    predictions_pdf = trends.highway_mpg_prediction(spark, sample_dir).toPandas()
    assert sorted(predictions_pdf["config_id"]) == sorted(holdout_pdf["config_id"])
    mae = (
        (predictions_pdf["predicted_hwy"] - predictions_pdf["hwy"])
        .abs()
        .mean(skipna=False)
    )
    assert mae < 0.5 * (holdout_pdf["hwy"] - baseline).abs().mean()


def test_class_imputation_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    pdf = read_clean_history(sample_dir)
    train_mask = pdf["class"].fillna("").ne("") & (pdf["config_id"] % 5 != 0)
    predictions_pdf = trends.class_imputation(spark, sample_dir).toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="known_class")
    assert sorted(predictions_pdf["config_id"]) == sorted(pdf["config_id"][~train_mask])
    assert set(predictions_pdf["predicted_class"]) <= set(pdf["class"][train_mask])
    baseline_error = (
        labeled_pdf["known_class"].ne(pdf["class"][train_mask].mode()[0]).mean()
    )
    assert (
        labeled_pdf["known_class"].ne(labeled_pdf["predicted_class"]).mean()
        < 0.25 * baseline_error
    )


@pytest.mark.parametrize(
    ("learner", "hidden"),
    [
        (
            learning.score_highway_prediction,
            {"cty": 99.0, "hwy": 6.0, "combined_mpg": 1.0},
        ),
        (learning.impute_classes, {"class": "tampered"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, request, learner, hidden
):
    def collect_predictions(df):
        result_df = learner(df)
        return collect_rows(result_df.select("config_id", result_df.columns[-1]))

    original_df = inputs.read_history_vehicles(spark, awkward_dir)
    corrupted_df = original_df.withColumns(
        {
            c: when(learning.is_held_out(), x).otherwise(col(c))
            for c, x in hidden.items()
        }
    )
    expected = collect_predictions(original_df)
    assert len(expected) >= original_df.where(learning.is_held_out()).count()
    assert all(value is not None for _, value in expected)
    request.getfixturevalue("tiny_tasks")
    assert_same_rows(collect_predictions(corrupted_df), expected)


@pytest.mark.parametrize(
    "learner", [learning.score_highway_prediction, learning.impute_classes]
)
def test_learners_handle_zero_or_one_training_row(spark, learner):
    holdout_row = make_rating(
        "van", manufacturer=None, model="new", trans=None, displ=9.0, hwy=11.0
    )
    assert learner(make_typed_vehicles_df(spark, [holdout_row])).isEmpty()
    (row,) = learner(
        make_typed_vehicles_df(spark, [holdout_row, make_rating()])
    ).collect()
    assert row[-1] in ("wagon", pytest.approx(18))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    groups = (
        run_plain_sql("clean_vehicles", data_dir).to_pandas().groupby(["year", "class"])
    )
    actual = rankings.approx_mpg_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * groups.ngroups
    for year, vehicle_class, percent, n, estimate in actual:
        values = np.sort(groups.get_group((year, vehicle_class))["combined_mpg"])
        ranks = [
            np.floor((percent / 100 - 0.002) * n),
            np.ceil((percent / 100 + 0.002) * n) + 1,
        ]
        low, high = values[np.clip(ranks, 1, n).astype(int) - 1]
        assert n == len(values)
        assert low <= estimate <= high


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    history_pdf = read_clean_history(data_dir)
    groups = {None: history_pdf, **dict(list(history_pdf.groupby("year")))}
    estimates_df = trends.approx_distinct_counts(spark, data_dir)
    actual = {row["year"]: row[1:] for row in estimates_df.collect()}
    assert actual.keys() == groups.keys()
    for year, pdf in groups.items():
        rating_count = len(pdf.drop_duplicates(list(RATING_COLUMNS)))
        expected = (
            pdf["manufacturer"].nunique(),
            pdf.groupby(list(MODEL)).ngroups,
            rating_count,
        )
        assert actual[year][0] == len(pdf)
        assert actual[year][1:] == pytest.approx(expected, rel=0.03)


def test_distinct_counts_distinguish_nulls_in_different_columns(spark):
    rows = [
        make_rating(manufacturer=None, model="x"),
        make_rating(manufacturer="x", model=None),
    ]
    counts_df = sketches.estimate_distinct_counts(make_vehicles_df(spark, rows))
    assert_same_rows(counts_df.collect(), [(2008, 2, 1, 0, 2), (None, 2, 1, 0, 2)])
    assert collect_rows(
        sketches.estimate_distinct_counts(make_vehicles_df(spark, []))
    ) == [(None, 0, 0, 0, 0)]
