"""Queries on the multi-year history: trends, rankings, outliers, ML models and revisions."""

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis import history, learning, sketches
from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.plans.rating_versions import build_version_history
from fuelstats.plans.revisions import RatingStore, find_invalid_upserts
from fuelstats.queries import inputs
from fuelstats.sources import filesystem
from fuelstats.sources.tables import write_dataset
from fuelstats.workspace import new_folder


def efficiency_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each efficiency band's share of the configurations per year."""
    return history.efficiency_band_mix(inputs.read_history_vehicles(spark, data_dir))


def consecutive_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired test on each year-over-year change."""
    return history.consecutive_year_comparison(_read_model_years(spark, data_dir))


def year_pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of years using the models present in both."""
    return history.year_pair_changes(_read_model_years(spark, data_dir))


def model_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an efficiency index per year, controlling for changes in the model mix."""
    return history.fit_model_year_effects(_read_model_years(spark, data_dir))


def manufacturer_yearly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the qualifying manufacturers per year and include their previous year's rank."""
    return history.manufacturer_yearly_ranks(_read_model_years(spark, data_dir))


def top_models_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most efficient models per year and class."""
    return history.get_top_models_per_class(
        inputs.read_history_vehicles(spark, data_dir)
    )


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid ratings that are outliers within their year and class."""
    return history.rating_outliers(
        inputs.read_history_vehicles(spark, data_dir)
    ).select(
        "config_id",
        "year",
        "class",
        "combined_mpg",
        "lower_fence",
        "upper_fence",
        "side",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of manufacturers, models and ratings per year and overall."""
    return sketches.estimate_distinct_counts(
        inputs.read_history_vehicles(spark, data_dir)
    )


def efficiency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the model-years into four segments by engine size and MPG."""
    return learning.cluster_by_efficiency(inputs.read_history_vehicles(spark, data_dir))


def highway_mpg_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a highway MPG model on vehicle specifications and score held-out configurations."""
    return learning.score_highway_prediction(
        inputs.read_history_vehicles(spark, data_dir)
    )


def class_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle classes, and also predict the class of held-out ratings."""
    return learning.impute_classes(inputs.read_history_vehicles(spark, data_dir))


def merge_rating_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the publisher's updates, inserts and deletes into the stored ratings."""
    return _build_revised_store(spark, data_dir, output_dir).ratings()


def refresh_model_year_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored model-year medians, and report how revisions have changed them."""
    store = _build_revised_store(spark, data_dir, output_dir)
    store.refresh_medians()
    return store.median_changes_since(0)


def rejected_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid upserts that a merge skips, unchanged and with rejection reasons."""
    path = filesystem.join(
        output_dir or new_folder(spark, "revisions"), "rejected_revisions"
    )
    return write_dataset(
        find_invalid_upserts(inputs.read_revisions(spark, data_dir)), path
    )


def rating_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each rating with its validity period (SCD Type 2)."""
    path = filesystem.join(
        output_dir or new_folder(spark, "revisions"), "rating_versions"
    )
    versions = build_version_history(
        inputs.read_history(spark, data_dir), inputs.read_revisions(spark, data_dir)
    )
    return write_dataset(versions, path)


def _read_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_model_year_mpg(inputs.read_history_vehicles(spark, data_dir))


def _build_revised_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RatingStore:
    store = RatingStore(spark, output_dir or new_folder(spark, "rating-store"))
    store.load(inputs.read_history(spark, data_dir))
    store.merge(inputs.read_revisions(spark, data_dir))
    return store
