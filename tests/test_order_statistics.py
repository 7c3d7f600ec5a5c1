"""Test quantiles, row numbers, ranks and joins on the single-task and distributed code paths."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from fuelstats.operators import groups
from fuelstats.operators.distribution import Distribution, median, summarize
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.joins import join_lookup, filter_by_keys, merge_summaries
from fuelstats.operators.ordering import (
    TieMethod,
    top_n_per_group,
    with_row_number,
    with_rank,
)
from fuelstats.operators.sampling import sample_per_series
from fuelstats.operators.selection import Quantile
from fuelstats.operators.tally import count_rows, mean
from fuelstats.sources.literal import literal_table
from tests.brute_force import ks_distance, is_multiset_subset
from tests.compare import assert_same_rows, collect_rows

_rng = random.Random(3)
VALUES = {
    "hot": [_rng.choice([1.5, 1.5, _rng.uniform(-9, 9)]) for _ in range(200)],
    None: [float(_rng.randrange(12)) for _ in range(41)],
    "": [1.0, 2.0, 3.0, 10.0],
    "constant": [0.1] * 30,
    "single": [7.0],
}


@pytest.fixture
def rows(spark):
    pairs = [(key, value) for key, values in VALUES.items() for value in values]
    rows_with_ids = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return literal_table(
        spark, rows_with_ids, "id int, key string, x double"
    ).repartition(4)


def test_only_groups_above_row_limit_are_oversized(rows, tiny_tasks):
    flagged_df = GroupedRows.of(rows, ["key"]).apply(
        lambda df: df.select("key", lit(False).alias("large")),
        lambda df: df.select("key", lit(True).alias("large")),
    )
    assert dict(flagged_df.distinct().collect()) == {
        k: len(v) > 5 for k, v in VALUES.items()
    }


def test_detects_oversized_group_at_default_limit(spark):
    hot_key_count = groups.DEFAULT_MAX_GROUP_ROWS * 5 // 4
    skewed_df = spark.range(3 * hot_key_count).withColumn(
        "key", greatest("id", lit(hot_key_count))
    )
    assert len(GroupedRows.of(skewed_df, ["key"]).oversized) == 1


def test_quantiles_interpolate(rows, either_route):
    summary_df = summarize(
        rows.withColumn("y", col("x") * col("x")),
        ["key"],
        n=count_rows(),
        least=Quantile("x", 0.0),
        low=Quantile("x", 0.3),
        middle=median("y"),
        mean=mean("x"),
    )
    expected = [
        (key, len(x), min(x), np.quantile(x, 0.3), np.median(np.square(x)), np.mean(x))
        for key, x in VALUES.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_too_many_oversized_groups_fall_back_to_distributed_path(
    rows, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", 1)
    medians = dict(summarize(rows, ["key"], middle=median("x")).collect())
    assert medians == {key: np.median(values) for key, values in VALUES.items()}


def test_global_aggregation_always_returns_one_row(rows, either_route):
    all_values = [value for values in VALUES.values() for value in values]
    aggs = {"n": count_rows(), "middle": median("x")}
    assert collect_rows(summarize(rows, [], **aggs)) == [
        (len(all_values), np.median(all_values))
    ]
    assert collect_rows(summarize(rows.filter("id < 0"), [], **aggs)) == [(0, None)]


def test_values_at_matches_sorted_values(spark, rows, either_route):
    expected = [
        (k, i, x) for k, values in VALUES.items() for i, x in enumerate(sorted(values))
    ]
    positions_df = literal_table(spark, expected, "key string, position bigint")
    result_df = Distribution.of(rows, ["key"], ["x"]).values_at(positions_df)
    assert_same_rows(result_df.collect(), expected)


def test_row_numbers_follow_sort_order_within_each_group(rows, either_route):
    numbered_df = with_row_number(rows, [desc("x"), "id"], ["key"]).select(
        "key", "position", "x"
    )
    expected = [
        (key, position, value)
        for key, values in VALUES.items()
        for position, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize("ties", list(TieMethod))
def test_ranks_follow_tie_method(rows, either_route, ties):
    def compute_rank(value, values):
        smaller_values = [other for other in values if other < value]
        return {
            TieMethod.GAPS: len(smaller_values) + 1,
            TieMethod.DENSE: len(set(smaller_values)) + 1,
            TieMethod.AVERAGE: len(smaller_values) + (values.count(value) + 1) / 2,
        }[ties]

    ranked_df = with_rank(GroupedRows.of(rows, ["key"]), "rank", col("x"), ties).drop(
        "id"
    )
    expected = [
        (key, x, compute_rank(x, values))
        for key, values in VALUES.items()
        for x in values
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_top_n_per_group_includes_ties(rows, either_route):
    expected = [
        (key, x, rank)
        for key, values in VALUES.items()
        for x in values
        if (rank := 1 + sum(other < x for other in values)) <= 3
    ]
    top_n_df = top_n_per_group(rows, ["key"], "rank", col("x"), places=3).drop("id")
    assert_same_rows(top_n_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_standard_join(rows, either_route, how):
    lookup_df = rows.filter("x > 0").groupBy("x").count()
    joined_df = join_lookup(rows, lookup_df, ["x"], weight="count", how=how)
    assert_same_rows(joined_df.collect(), rows.join(lookup_df, "x", how).collect())


def test_filter_by_keys_matches_semi_join(rows, either_route):
    keys_df = rows.filter("x > 0").select("x").distinct()
    filtered_df = filter_by_keys(rows, keys_df)
    assert_same_rows(filtered_df.collect(), rows.filter("x > 0").collect())


def test_merge_summaries_matches_null_keys(spark):
    left_df = literal_table(spark, [(None, 1), ("a", None)], "key string, first int")
    right_df = literal_table(spark, [(None, 2), ("b", 3)], "key string, second int")
    merged_df = merge_summaries(left_df, right_df, keys=["key"])
    assert_same_rows(
        merged_df.collect(), [(None, 1, 2), ("a", None, None), ("b", None, 3)]
    )


def test_sample_is_fixed_size_uniform_and_independent_of_partitioning(spark):
    large_series = [(1, 0.0)] * 3_000 + [(1, float(value)) for value in range(1, 6_001)]
    small_series = [(2, 5.0), (2, 5.0), (2, 6.0)]
    df = literal_table(spark, large_series + small_series, "series int, x double")
    sample, repartitioned_sample = (
        sorted(
            collect_rows(
                sample_per_series(df.repartition(n), "series", ["x"], 2_000, seed=42)
            )
        )
        for n in (1, 7)
    )
    assert sample == repartitioned_sample
    assert sample[2_000:] == small_series
    assert is_multiset_subset(sample[:2_000], large_series)
    assert (
        ks_distance([x for _, x in sample[:2_000]], [x for _, x in large_series]) < 0.04
    )
