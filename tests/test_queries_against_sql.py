"""Test that every query expressible in SQL matches its reference SQL result."""

import pytest

from fuelstats.cli import discover_queries
from fuelstats.queries import plain_sql
from tests.compare import assert_matches_plain_sql

# Together, these queries cover every operator with a separate code path for oversized groups.
SIZE_DEPENDENT = [
    "class_drivetrain_intensity",
    "displacement_highway_relation",
    "manufacturer_rank_agreement",
    "paired_change_by_manufacturer",
    "rating_outliers",
    "stream_paired_change",
]


@pytest.mark.parametrize("name", plain_sql.names())
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_plain_sql(
        discover_queries()[name](spark, awkward_dir), name, awkward_dir
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_oversized_groups(spark, awkward_dir, tiny_tasks, name):
    assert_matches_plain_sql(
        discover_queries()[name](spark, awkward_dir), name, awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["data_quality", "manufacturer_medians", "wilcoxon_test"]
)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_plain_sql(discover_queries()[name](spark, data_dir), name, data_dir)
