"""Queries on how the same models changed between two years."""

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis import change, pairing
from fuelstats.analysis.model_years import (
    compute_model_year_medians,
    compute_model_year_mpg,
)
from fuelstats.analysis.pairing import Years
from fuelstats.operators import signed_rank
from fuelstats.operators.bootstrap import DEFAULT_BOOTSTRAP, Bootstrap
from fuelstats.queries import inputs
from fuelstats.queries.inputs import STUDY_YEARS


def paired_comparison(
    spark: SparkSession, data_dir: str, bootstrap: Bootstrap = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Test whether the same models improved between the two years in the dataset."""
    return change.compare_two_years(inputs.read_vehicles(spark, data_dir), bootstrap)


def year_pivot(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Pivot each model's median combined MPG into one column per year."""
    vehicles_df = years.restrict(inputs.read_vehicles(spark, data_dir))
    return pairing.pivot_by_year(compute_model_year_mpg(vehicles_df), years)


def paired_models(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """List the models rated in both years with their MPG change; raise if there are none."""
    return pairing.require_pairs(inputs.pairs(spark, data_dir, years), years)


def signed_ranks(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Rank the changed models by absolute MPG change, as in the signed-rank test."""
    pairs_df = inputs.pairs(spark, data_dir, years).drop("older_mpg", "newer_mpg")
    return signed_rank.with_signed_ranks(pairs_df, "change_mpg")


def wilcoxon_test(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return the rank sums, z-score and p-value of the signed-rank test on the MPG changes."""
    return signed_rank.signed_rank_test(
        change.get_change_distribution(inputs.pairs(spark, data_dir, years))
    )


def bootstrap_medians(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Compute a reproducible bootstrap distribution of the median change."""
    return change.compute_bootstrap_medians(
        inputs.pairs(spark, data_dir, years), bootstrap
    )


def paired_shift_estimate(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Estimate the location shift that the signed-rank test detects."""
    return change.estimate_shift(inputs.pairs(spark, data_dir, years))


def paired_change_by_manufacturer(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Test the change within each manufacturer that has at least three paired models."""
    return change.compute_change_by_manufacturer(inputs.pairs(spark, data_dir, years))


def paired_change_by_class(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Estimate the median change and its bootstrap confidence interval for each class."""
    return change.compute_change_by_class(
        inputs.read_vehicles(spark, data_dir), years, bootstrap
    )


def paired_change_by_metric(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Test the change in city, highway and combined MPG and in fuel intensity."""
    vehicles_df = years.restrict(inputs.read_vehicles(spark, data_dir))
    return change.compute_change_by_metric(
        compute_model_year_medians(vehicles_df), years
    )


def paired_vs_pooled_change(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compare the within-model change with unpaired changes to show the model mix effect."""
    return change.compare_paired_and_pooled_change(
        inputs.read_vehicles(spark, data_dir), years
    )


def class_mix_decomposition(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Decompose the change in mean fuel intensity into within-class and class mix effects."""
    return change.decompose_class_mix(inputs.read_vehicles(spark, data_dir), years)


def panel_balance(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count the models and ratings retained and dropped by pairing, per manufacturer."""
    return pairing.panel_balance(inputs.read_vehicles(spark, data_dir), years)


def most_changed_models(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """List the models with the 25 largest increases and 25 largest decreases in combined MPG."""
    return pairing.get_most_changed_models(inputs.pairs(spark, data_dir, years))


def band_transitions(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count the paired models' transitions between efficiency bands."""
    return pairing.band_transitions(inputs.pairs(spark, data_dir, years))
