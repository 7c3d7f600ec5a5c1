"""Test the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from fuelstats.analysis import history, pairing
from fuelstats.operators import cleaning, joins, quality
from fuelstats.operators.signed_rank import with_signed_ranks
from fuelstats.queries import inputs, reports


def explain_plan(df, mode="formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def raw_scan(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/ratings_raw.parquet")


@pytest.fixture
def changes(spark):
    return spark.range(50).selectExpr(
        "'a' AS manufacturer", "id AS model", "id - 9D AS change_mpg"
    )


def test_cleaning_runs_in_one_jvm_stage_and_parses_each_number_once(raw_scan):
    plan = explain_plan(cleaning.clean(raw_scan))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("RLIKE") == 5


def test_unused_string_columns_are_pruned(raw_scan):
    plan = explain_plan(cleaning.clean(raw_scan).select("class", "combined_mpg"))
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: (.*)", plan)[1]
    )
    assert scanned_columns == ["displ", "year", "cyl", "cty", "hwy", "class"]


def test_range_filters_on_typed_table_are_pushed_down(spark, sample_dir):
    plan = explain_plan(inputs.read_history_vehicles(spark, sample_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert "GreaterThanOrEqual(year,1980)" in pushed_filters
    assert "LessThanOrEqual(hwy,100.0)" in pushed_filters


def test_data_quality_uses_one_scan_and_one_hash_exchange(raw_scan):
    plan = explain_plan(quality.data_quality(raw_scan), "simple")
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_vehicle_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = explain_plan(
        reports.vehicle_lookup(spark, sample_dir, year=2001, vehicle_class="wagon")
    )
    assert re.search(r"PartitionFilters: .*year#\d+ = 2001", plan)
    assert "EqualTo(class,wagon)" in plan
    assert "EqualTo(manufacturer,belthorix)" in plan


def test_top_n_applies_partial_limit_before_shuffle(
    spark, sample_dir, changes, monkeypatch
):
    top_n_dfs = [pairing.get_most_changed_models(changes)]
    monkeypatch.setattr(joins, "checkpoint", lambda df: top_n_dfs.append(df) or df)
    history.get_top_models_per_class(inputs.read_history_vehicles(spark, sample_dir))
    assert len(top_n_dfs) == 2
    for top_n_df in top_n_dfs:
        assert re.search("WindowGroupLimit.*Partial", explain_plan(top_n_df, "simple"))


def test_ranking_oversized_group_avoids_single_partition(changes, tiny_tasks):
    plan = explain_plan(with_signed_ranks(changes, "change_mpg"))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
