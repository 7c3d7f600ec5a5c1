"""Incrementally apply publisher revisions to stored clean ratings and their model-year medians."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.errors import InputError
from fuelstats.functions.numeric import NOISE
from fuelstats.operators import cleaning
from fuelstats.operators.joins import filter_by_keys, union_by_name
from fuelstats.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    MODEL_YEAR,
    RATING_TYPES,
    require_columns,
)
from fuelstats.session import run_concurrently
from fuelstats.sources import filesystem
from fuelstats.sources.versioned import DELETED, VersionedTable
from fuelstats.workspace import checkpoint

REVISION_TYPES = {
    "revision_id": "bigint",
    "config_id": "bigint",
    "revised_at": "timestamp_ltz",
    "change_kind": "string",
    **RATING_TYPES,
}
REVISION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVISION_TYPES.items()
)


def events(revisions_df: DataFrame) -> DataFrame:
    """Return the change events: cleaned valid upserts, and deletions flagged as ``withdrawn``."""
    require_columns(revisions_df, tuple(REVISION_TYPES))
    upserts_df = cleaning.clean(revisions_df.filter(~_is_deletion()), null_tokens=False)
    deletions_df = revisions_df.filter(_is_deletion()).select(
        "config_id", "revision_id", "revised_at"
    )
    return union_by_name(
        df.withColumn("withdrawn", lit(df is deletions_df))
        for df in (upserts_df, deletions_df)
    )


def find_invalid_upserts(revisions_df: DataFrame) -> DataFrame:
    """Return deduplicated upserts that fail validation, with their raw values and ``reasons``."""
    require_columns(revisions_df, tuple(REVISION_TYPES))
    upserts_df = revisions_df.filter(~_is_deletion()).select(*REVISION_TYPES)
    return cleaning.get_rejected_rows(upserts_df, null_tokens=False).dropDuplicates(
        ["revision_id"]
    )


class RatingStore:
    """Store for clean ratings keyed by ``config_id``, model-year medians and rejected revisions.

    Each revised rating records its last revision, and deleted ratings are kept as tombstones.
    A revision applies only if it is newer than the stored one, so revisions may arrive out of
    order, in any batches and more than once. Each step is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.configurations = VersionedTable(
            spark,
            filesystem.join(store_dir, "configurations"),
            f"config_id bigint, {CLEAN_SCHEMA}, revision_id bigint, revised_at timestamp_ltz, "
            "withdrawn boolean",
            keys=("config_id",),
        )
        self.medians = VersionedTable(
            spark,
            filesystem.join(store_dir, "model_year_medians"),
            "manufacturer string, model string, year int, configurations bigint, "
            "median_combined_mpg double",
            keys=MODEL_YEAR,
        )
        self.quarantine = VersionedTable(
            spark,
            filesystem.join(store_dir, "quarantine"),
            f"{REVISION_SCHEMA}, reasons string",
            keys=("revision_id",),
        )
        self.refresh_reports = VersionedTable(
            spark,
            filesystem.join(store_dir, "refresh_reports"),
            "manufacturer string, model string, year int, status string, "
            "old_configurations bigint, new_configurations bigint, "
            "old_median_combined_mpg double, new_median_combined_mpg double",
        )

    def load(self, history_df: DataFrame) -> None:
        """Write the clean rows of a typed extract as version 0, unless already loaded."""
        if self.configurations.latest_version() is None:
            null_revision_cols = {"revision_id": lit(None), "revised_at": lit(None)}
            clean_df = cleaning.clean(history_df, null_tokens=False).withColumns(
                null_revision_cols
            )
            self.configurations.replace(
                clean_df.withColumn("withdrawn", lit(False)), version=0
            )

    def ratings(self, version: int | None = None) -> DataFrame:
        """Return the active ratings with their ``last_revision_id``, null if never revised."""
        return (
            self.configurations.read(version)
            .filter(~col("withdrawn"))
            .select(
                "config_id",
                *CLEAN_COLUMNS,
                col("revision_id").alias("last_revision_id"),
            )
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Apply revisions, writing only the ratings that change, and quarantine invalid upserts."""
        next_version = self._loaded_version() + 1
        events_df = events(revisions_df)
        latest_df = events_df.groupBy("config_id").agg(
            max_by(struct(*self.configurations.columns), _revision_order()).alias(
                "winner"
            ),
            F.max(_revision_order()).alias("offered"),
        )
        revised_df = self.configurations.read().filter(col("revision_id").isNotNull())
        updates_df = (
            latest_df.join(
                revised_df.select("config_id", _revision_order().alias("held")),
                "config_id",
                "left",
            )
            .filter(col("held").isNull() | (col("offered") > col("held")))
            .select("winner.*")
        )
        invalid_df = find_invalid_upserts(revisions_df)
        run_concurrently(
            self.spark,
            lambda: self.configurations.upsert(updates_df, next_version),
            lambda: self.quarantine.upsert(
                invalid_df, (self.quarantine.latest_version() or 0) + 1
            ),
        )

    def refresh_medians(self) -> DataFrame:
        """Incrementally refresh the stored medians and report the model-years that changed.

        The medians share the version of the ratings they were computed from. Only model-years
        affected by later revisions are recomputed. The report is written first, so rerunning a
        refresh returns the same report, even after an interruption.
        """
        ratings_version = self._loaded_version()
        medians_version = self.medians.latest_version()
        if medians_version is None:
            medians_version = (
                0 if self.configurations.has_history_since(0) else ratings_version
            )
            self.medians.replace(
                compute_model_year_mpg(self.ratings(medians_version)), medians_version
            )
        if ratings_version > medians_version:
            affected_keys_df = checkpoint(
                self._touched_model_years(medians_version, ratings_version)
            )
            mpg_df = self.ratings(ratings_version).select(
                "config_id", *MODEL_YEAR, "combined_mpg"
            )
            new_df = compute_model_year_mpg(filter_by_keys(mpg_df, affected_keys_df))
            old_df = self.medians.read(medians_version).join(
                affected_keys_df, list(MODEL_YEAR), "left_semi"
            )
            comparison_df = checkpoint(_compare_medians(old_df, new_df))
            self.refresh_reports.replace(
                comparison_df.dropna(subset="status"), ratings_version
            )
            self.medians.upsert(_to_change_records(comparison_df), ratings_version)
        return self.refresh_reports.read()

    def median_changes_since(self, version: int) -> DataFrame:
        """Report changes to the stored medians since ``version``; 0 is the initial load."""
        if not self.medians.can_read(version):
            raise InputError(f"{self.medians.path} no longer holds version {version}")
        comparison_df = _compare_medians(
            self.medians.read(version), self.medians.read()
        )
        return comparison_df.dropna(subset="status")

    def _touched_model_years(
        self, medians_version: int, ratings_version: int
    ) -> DataFrame:
        """Return the model-years revisions may have changed, or all if old versions have expired."""
        if self.configurations.has_history_since(medians_version):
            after_df = self.configurations.changes(medians_version, ratings_version)
            before_df = self.ratings(medians_version).join(
                after_df, "config_id", "left_semi"
            )
        else:
            after_df = self.ratings(ratings_version)
            before_df = self.medians.read(medians_version)
        return union_by_name([before_df, after_df]).select(*MODEL_YEAR).distinct()

    def _loaded_version(self) -> int:
        version = self.configurations.latest_version()
        if version is None:
            raise InputError(
                f"No ratings have been loaded into {self.configurations.path}"
            )
        return version


def _is_deletion() -> Column:
    return col("change_kind").eqNullSafe("delete")


def _revision_order() -> Column:
    return struct("revised_at", "revision_id")


def _compare_medians(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    metric_cols = ("configurations", "median_combined_mpg")
    old_df = old_df.withColumnsRenamed({name: f"old_{name}" for name in metric_cols})
    new_df = new_df.withColumnsRenamed({name: f"new_{name}" for name in metric_cols})
    old_count = col("old_configurations")
    new_count = col("new_configurations")
    old_median = col("old_median_combined_mpg")
    new_median = col("new_median_combined_mpg")
    status = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(
            (old_count != new_count) | (F.abs(new_median - old_median) > NOISE),
            "updated",
        )
    )
    return (
        old_df.join(new_df, list(MODEL_YEAR), "full")
        .fillna(0, subset=["old_configurations", "new_configurations"])
        .select(
            *MODEL_YEAR,
            status.alias("status"),
            old_count,
            new_count,
            old_median,
            new_median,
        )
    )


def _to_change_records(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.select(
        *MODEL_YEAR,
        col("new_configurations").alias("configurations"),
        col("new_median_combined_mpg").alias("median_combined_mpg"),
        (col("new_configurations") == 0).alias(DELETED),
    )
