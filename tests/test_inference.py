"""Check the signed-rank test, bootstrap and Hodges-Lehmann estimate against brute-force results."""

import random
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pytest

from fuelstats.analysis import change, pairing
from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.analysis.pairing import Years
from fuelstats.errors import UnsuitableDataError
from fuelstats.operators.bootstrap import Bootstrap
from fuelstats.operators.distribution import Distribution
from fuelstats.operators.signed_rank import signed_rank_test, with_signed_ranks
from fuelstats.queries import paired
from fuelstats.sources.literal import literal_table
from tests import brute_force
from tests.builders import make_panel, make_rating, make_vehicles_df
from tests.compare import assert_same_rows, collect_rows, run_plain_sql

_rng = random.Random(5)
CHANGES = {
    "tied": [0.0, 1.0, -1.0, 2.0],
    "zeros": [0.0, 0.0],
    "one": [-0.4],
    "odd": [_rng.gauss(0.3, 1) for _ in range(9)],
    "many": [_rng.choice([0.0, 0.5, -0.5, _rng.gauss(1, 3)]) for _ in range(120)],
    "far apart": [-95.0, -94.9, 95.0, 94.8],
}
YEARS = Years(1999, 2008)


def pairs(spark, *labels):
    rows = [(label, value) for label in labels for value in CHANGES[label]]
    return literal_table(spark, rows, "label string, change_mpg double")


def test_signed_rank_test_matches_brute_force_per_group(spark, either_route):
    result_df = signed_rank_test(
        change.get_change_distribution(pairs(spark, *CHANGES), "label")
    )
    expected = [
        (label, *brute_force.signed_rank_test(x)) for label, x in CHANGES.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_signed_rank_test_handles_empty_input(spark):
    assert collect_rows(
        signed_rank_test(change.get_change_distribution(pairs(spark)))
    ) == [(0, 0, 0, 0, None, None)]


def test_signed_rank_test_does_not_overflow_on_billions_of_pairs(spark):
    counts = [(1.0, 3_000_000_000), (-1.0, 2_999_900_000)]
    weighted_df = literal_table(spark, counts, "change_mpg double, _weight bigint")
    result = signed_rank_test(change.get_change_distribution(weighted_df)).first()
    assert result["z_score"] == pytest.approx(-100_000 / 5_999_900_000**0.5)


def test_equal_absolute_values_share_average_rank(spark):
    ranked_df = with_signed_ranks(pairs(spark, "tied"), "change_mpg")
    assert dict(ranked_df.select("change_mpg", "signed_rank").collect()) == {
        1: 1.5,
        -1: -1.5,
        2: 3,
    }


def test_bootstrap_median_distribution_matches_naive_resampling(spark):
    medians_pdf = (
        Bootstrap()
        .medians(change.get_change_distribution(pairs(spark, *CHANGES), "label"))
        .toPandas()
    )
    assert set(medians_pdf["label"]) == set(CHANGES)
    for label, group_pdf in medians_pdf.groupby("label"):
        expected = brute_force.resample_medians(CHANGES[label])
        assert sorted(group_pdf["replicate"]) == list(range(10_000))
        assert brute_force.ks_distance(group_pdf["resample_median"], expected) < 0.02


def test_bootstrap_depends_on_seed_not_partitioning(spark, request):
    def collect_medians(num_partitions, seed):
        shuffled_df = pairs(spark, "many").repartition(num_partitions)
        return sorted(
            change.compute_bootstrap_medians(
                shuffled_df, Bootstrap(777, seed)
            ).collect()
        )

    baseline = collect_medians(1, seed=42)
    assert len(baseline) == 777
    assert collect_medians(1, seed=43) != baseline
    request.getfixturevalue("tiny_tasks")
    assert collect_medians(5, seed=42) == baseline


def test_bootstrap_interval_deduplicates_position_lookups(spark, monkeypatch):
    distribution = change.get_change_distribution(pairs(spark, "tied"), "label")
    medians = [
        row["resample_median"] for row in Bootstrap().medians(distribution).collect()
    ]
    lookups, values_at = [], Distribution.values_at
    monkeypatch.setattr(
        Distribution,
        "values_at",
        lambda self, df: lookups.append(df) or values_at(self, df),
    )
    _, *bounds = Bootstrap().interval(distribution).first()
    assert bounds == pytest.approx(np.quantile(medians, [0.025, 0.975]))
    assert lookups[0].count() <= 2 * len(
        list(combinations_with_replacement(CHANGES["tied"], 2))
    )


def test_bootstrap_handles_empty_input_and_rejects_zero_resamples(spark):
    assert change.compute_bootstrap_medians(pairs(spark)).isEmpty()
    with pytest.raises(ValueError, match="at least one resample"):
        Bootstrap(resamples=0)


def walsh_median(values):
    return np.median([(a + b) / 2 for a, b in combinations_with_replacement(values, 2)])


@pytest.mark.parametrize("label", CHANGES)
def test_shift_estimate_matches_walsh_median(spark, label):
    count, shift = change.estimate_shift(pairs(spark, label)).first()
    assert count == len(CHANGES[label])
    assert shift == pytest.approx(walsh_median(CHANGES[label]), abs=0.5001e-4)


def test_shift_estimate_handles_empty_input(spark):
    assert collect_rows(change.estimate_shift(pairs(spark))) == [(0, None)]


def test_compare_two_years_on_small_panel_in_both_year_orders(spark):
    result = change.compare_two_years(
        make_vehicles_df(spark, make_panel()), Bootstrap(500)
    ).first()
    assert result[:3] == (1999, 2008, 7)
    assert result["median_change_mpg"] == pytest.approx(2)
    # The only negative change ties for ranks 3 and 4 of six. Under the null hypothesis,
    # the rank sum has mean 10.5 and variance 22.625.
    pvalue = 2 * NormalDist(10.5, 22.625**0.5).cdf(3.5)
    assert result[6:] == (5, 1, 1, 3.5, pytest.approx(pvalue))

    reversed_result = change.compare_two_years(
        make_vehicles_df(spark, make_panel((2020, 2001))), Bootstrap(1)
    ).first()
    assert reversed_result[:2] == (2001, 2020)
    assert reversed_result["median_change_mpg"] == -result["median_change_mpg"]
    assert reversed_result["wilcoxon_pvalue"] == result["wilcoxon_pvalue"]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "exactly two years"),
        (
            [*make_panel(), make_rating(year=2015, model=None)],
            r"exactly two years.*1999, 2008, 2015",
        ),
        (
            [make_rating(year=1999), make_rating(manufacturer="other")],
            "No model .* both 1999 and 2008",
        ),
    ],
)
def test_unsuitable_ratings_raise_descriptive_error(spark, rows, message):
    with pytest.raises(UnsuitableDataError, match=message):
        change.compare_two_years(make_vehicles_df(spark, rows))


def test_analyses_without_pairs(spark):
    single_year_df = make_vehicles_df(spark, [make_rating()])
    empty_pairs_df = pairing.pair_models(compute_model_year_mpg(single_year_df), YEARS)
    with pytest.raises(UnsuitableDataError):
        pairing.require_pairs(empty_pairs_df, YEARS)
    expected_summary = [
        (series, 0, *[None] * 7) for series in ("1999", "2008", "change")
    ]
    assert_same_rows(
        change.describe_pairs(empty_pairs_df, YEARS).collect(), expected_summary
    )
    assert collect_rows(
        change.compare_paired_and_pooled_change(single_year_df, YEARS)
    ) == [(None,) * 4]
    assert change.decompose_class_mix(single_year_df, YEARS).isEmpty()


def test_paired_comparison_on_sample_tables(spark, sample_dir):
    changes = run_plain_sql("paired_models", sample_dir)["change_mpg"].to_numpy()
    result = paired.paired_comparison(spark, sample_dir).first()
    *_, statistic, _, pvalue = brute_force.signed_rank_test(changes.tolist())
    sign_counts = [int((np.sign(changes) == sign).sum()) for sign in (1, 0, -1)]
    assert result[:4] == (1999, 2008, len(changes), np.median(changes))
    assert result[6:] == pytest.approx(
        (*sign_counts, statistic, pvalue), rel=1e-9, abs=0
    )
    brute_force.assert_bootstrap_interval(result["ci_low"], result["ci_high"], changes)

    shift = paired.paired_shift_estimate(spark, sample_dir).first()["shift_mpg"]
    assert shift == pytest.approx(walsh_median(changes), abs=0.5001e-4)
    medians = paired.bootstrap_medians(spark, sample_dir).toPandas()[
        "median_change_mpg"
    ]
    assert (
        brute_force.ks_distance(medians, brute_force.resample_medians(changes)) < 0.02
    )


def test_change_by_class_on_edge_case_tables(spark, awkward_dir):
    clean_pdf = run_plain_sql("clean_vehicles", awkward_dir).to_pandas()
    model_years = clean_pdf.groupby(["class", "manufacturer", "model", "year"])
    mpg = model_years["combined_mpg"].median().unstack()
    expected = dict(list((mpg[2008] - mpg[1999]).dropna().groupby("class")))
    actual = paired.paired_change_by_class(spark, awkward_dir).collect()
    assert sorted(row["class"] for row in actual) == sorted(expected)
    for vehicle_class, count, median, ci_low, ci_high in actual:
        assert (count, median) == (
            len(expected[vehicle_class]),
            expected[vehicle_class].median(),
        )
        brute_force.assert_bootstrap_interval(ci_low, ci_high, expected[vehicle_class])
