"""Test that revision merges are order-independent and idempotent."""

import math
from datetime import timedelta
from pathlib import Path

import pytest

from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.errors import InputError
from fuelstats.plans.rating_versions import ratings_as_of, build_version_history
from fuelstats.plans.revisions import RatingStore, find_invalid_upserts
from fuelstats.queries import trends
from fuelstats.sources import versioned
from tests.builders import START, make_edge_case_tables, make_rating, table
from tests.compare import assert_matches_plain_sql, assert_same_rows, collect_rows


def make_revision(revision_id, config_id, day, kind="upsert", **overrides):
    revised_at = START + timedelta(days=day)
    metadata = {
        "revision_id": revision_id,
        "config_id": config_id,
        "revised_at": revised_at,
        "change_kind": kind,
    }
    return metadata if kind == "delete" else {**metadata, **make_rating(**overrides)}


@pytest.fixture
def store(spark, tmp_path):
    return RatingStore(spark, str(tmp_path))


def test_merge_handles_out_of_order_and_overlapping_batches(
    spark, store, awkward_dir, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 2)
    tables = make_edge_case_tables()
    revisions = tables["rating_revisions"]
    store.load(table(spark, "rating_history", tables["rating_history"]))
    store.merge(table(spark, "rating_revisions", revisions[150:]))
    store.refresh_medians()
    store.merge(table(spark, "rating_revisions", revisions[:100]))
    store.merge(table(spark, "rating_revisions", revisions[50:200]))
    store.refresh_medians()
    assert_matches_plain_sql(store.ratings(), "merge_rating_revisions", awkward_dir)
    assert_same_rows(
        store.medians.read().collect(),
        compute_model_year_mpg(store.ratings()).collect(),
    )


def test_rerun_is_idempotent_and_stale_upsert_does_not_undo_delete(
    spark, store, tmp_path
):
    history_df = table(spark, "rating_history", [{"config_id": 1, **make_rating()}])
    invalid_upsert = make_revision(3, 2, day=1, hwy=500.0)
    revisions = [
        make_revision(1, 1, day=5, kind="delete"),
        invalid_upsert,
        invalid_upsert,
    ]
    store.load(history_df)
    store.merge(table(spark, "rating_revisions", revisions))
    assert collect_rows(store.refresh_medians().select("status")) == [("removed",)]

    reopened_store = RatingStore(spark, str(tmp_path))
    reopened_store.load(history_df)
    reopened_store.merge(
        table(spark, "rating_revisions", [*revisions, make_revision(2, 1, day=4)])
    )
    assert reopened_store.refresh_medians().isEmpty()
    assert reopened_store.ratings().isEmpty()
    assert reopened_store.medians.read().isEmpty()
    quarantined_df = reopened_store.quarantine.read().select("revision_id", "reasons")
    assert collect_rows(quarantined_df) == [(3, "hwy:out_of_range")]


def test_medians_refresh_after_old_versions_expire(spark, store, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 1)
    store.load(table(spark, "rating_history", [{"config_id": 1, **make_rating()}]))
    store.refresh_medians()
    store.merge(
        table(spark, "rating_revisions", [make_revision(1, 1, day=1, year=2009)])
    )
    next(
        Path(store.configurations.path).rglob("snapshot-0000000000-1/_SUCCESS")
    ).unlink()
    report_df = store.refresh_medians().select("year", "status")
    assert dict(report_df.collect()) == {2008: "removed", 2009: "added"}


def test_merge_requires_initial_load(spark, store):
    with pytest.raises(InputError, match="No ratings have been loaded"):
        store.merge(table(spark, "rating_revisions", []))


def test_repeated_refresh_returns_same_report(spark, awkward_dir, tmp_path):
    query_name = "refresh_model_year_medians"
    first_report_df = trends.refresh_model_year_medians(
        spark, awkward_dir, str(tmp_path)
    )
    stored_report_df = RatingStore(spark, str(tmp_path)).refresh_medians()
    second_report_df = trends.refresh_model_year_medians(
        spark, awkward_dir, str(tmp_path)
    )
    for report_df in (first_report_df, stored_report_df, second_report_df):
        assert_matches_plain_sql(report_df, query_name, awkward_dir)


def test_find_invalid_upserts_preserves_raw_values_and_skips_deletes(spark):
    invalid_upsert = make_revision(
        1, 9, day=1, kind="Delete", model=" x ", displ=math.nan, hwy=math.inf
    )
    revisions = [
        invalid_upsert,
        invalid_upsert,
        make_revision(2, 9, day=2),
        make_revision(3, 9, day=3, kind="delete"),
    ]
    (row,) = find_invalid_upserts(table(spark, "rating_revisions", revisions)).collect()
    assert (row.revision_id, row.model, row.reasons) == (
        1,
        " x ",
        "displ:missing,hwy:out_of_range",
    )
    assert math.isnan(row.displ)


def test_version_history_supports_point_in_time_queries(spark, either_route):
    history_df = table(
        spark, "rating_history", [{"config_id": n, **make_rating()} for n in (1, 2)]
    )
    revisions = [
        make_revision(1, 1, day=2, model="overtaken at once"),
        make_revision(2, 1, day=2, model="second"),
        make_revision(3, 1, day=4, kind="delete"),
        make_revision(4, 1, day=3, hwy=500.0),
        *[make_revision(5, 1, day=6, model="back")] * 2,
        *(make_revision(10 + day, 3, day, model=f"new {day}") for day in range(1, 9)),
    ]
    versions_df = build_version_history(
        history_df, table(spark, "rating_revisions", revisions)
    )
    periods_df = versions_df.filter("config_id = 1").select(
        "version", "revision_id", "valid_to"
    )
    day = timedelta(days=1)
    expected = [(1, None, START + 2 * day), (2, 2, START + 4 * day), (3, 5, None)]
    assert sorted(collect_rows(periods_df)) == expected
    assert {
        row.version for row in versions_df.filter("config_id = 3").collect()
    } == set(range(1, 9))

    def get_models_as_of(day_offset):
        ratings_df = ratings_as_of(versions_df, START + day_offset * day)
        return dict(ratings_df.select("config_id", "model").collect())

    assert get_models_as_of(0) == {1: "ridgeback", 2: "ridgeback"}
    assert get_models_as_of(2) == {1: "second", 2: "ridgeback", 3: "new 2"}
    assert get_models_as_of(4) == {2: "ridgeback", 3: "new 4"}
    assert get_models_as_of(99) == {1: "back", 2: "ridgeback", 3: "new 8"}
