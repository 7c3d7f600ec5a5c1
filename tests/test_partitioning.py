"""Test that high-cardinality aggregations keep task size bounded as the input grows."""

import re

import pytest
from fuelstats.operators import cleaning, groups, quality
from fuelstats.operators.partitioning import TASK_BYTES_SETTING
from fuelstats.plans.standings import MedianBenchmarks
from fuelstats.workspace import checkpoint
from tests.builders import make_panel, make_raw_df, settings
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("grouping") / "100% of a+b"
    make_raw_df(spark, make_panel()).coalesce(1).write.parquet(str(path))
    return path


def assert_tasks_scale_with_input(spark, input_dir, aggregate_fn):
    input_df = spark.read.parquet(str(input_dir))
    input_bytes = sum(file.stat().st_size for file in input_dir.glob("part-*"))
    task_bytes = input_bytes // (spark.sparkContext.defaultParallelism + 3)
    with settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}):
        aggregated_df = aggregate_fn(input_df)
    plan = aggregated_df._jdf.queryExecution().executedPlan().toString()
    _, scan_stage = re.split(
        rf", {input_bytes // task_bytes}\), REPARTITION_BY_NUM", plan
    )
    assert "Aggregate" not in scan_stage
    assert_same_rows(collect_rows(aggregated_df), collect_rows(aggregate_fn(input_df)))


def test_data_quality_partition_count_scales_with_input(spark, folder):
    assert_tasks_scale_with_input(spark, folder, quality.data_quality)


def test_duplicate_groups_partition_count_scales_with_input(spark, folder):
    assert_tasks_scale_with_input(spark, folder, quality.duplicate_groups)


def test_metrics_preaggregation_partition_count_scales_with_input(
    spark, folder, monkeypatch
):
    def capture_first_aggregation(ratings_df):
        captured_dfs = []
        monkeypatch.setattr(
            groups, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
        )
        MedianBenchmarks.of(cleaning.clean(ratings_df))
        return captured_dfs[0].select("*")

    assert_tasks_scale_with_input(spark, folder, capture_first_aggregation)
