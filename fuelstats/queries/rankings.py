"""Queries that benchmark models, manufacturers, classes, drivetrains and engine sizes."""

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis import benchmarks, coverage, engine_size, model_years, sketches
from fuelstats.plans.sql_report import run_standard_statement
from fuelstats.queries import inputs
from fuelstats.session import run_concurrently


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the clean ratings: years, row count, manufacturers, models and median MPG."""
    return coverage.dataset_overview(inputs.read_vehicles(spark, data_dir))


def model_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tested configurations to one row of medians per model and year."""
    return model_years.compute_model_year_medians(inputs.read_vehicles(spark, data_dir))


def model_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean combined MPG and displacement per model and year."""
    return model_years.compute_model_year_means(inputs.read_vehicles(spark, data_dir))


def year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of the per-model medians for each year."""
    return benchmarks.compute_yearly_medians(model_year_medians(spark, data_dir))


def manufacturer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manufacturers with at least three models by the median of their model-year medians."""
    vehicles_df = inputs.read_vehicles(spark, data_dir)
    medians_df = model_years.compute_model_year_medians(
        vehicles_df, model_years.MPG_MEASURES
    )
    return benchmarks.manufacturer_medians(medians_df)


def class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle classes by the median combined MPG of their configurations."""
    return benchmarks.class_medians(inputs.read_vehicles(spark, data_dir))


def drivetrain_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivetrains by the median combined MPG of their configurations."""
    return benchmarks.compute_drivetrain_medians(inputs.read_vehicles(spark, data_dir))


def efficiency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least efficient classes and the top manufacturer."""
    classes_df, manufacturers_df = run_concurrently(
        spark,
        lambda: class_medians(spark, data_dir),
        lambda: manufacturer_medians(spark, data_dir),
    )
    return benchmarks.get_efficiency_leaders(classes_df, manufacturers_df)


def sql_year_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and model counts and mean city, highway and combined MPG per year."""
    return run_standard_statement("year_balance", inputs.read_vehicles(spark, data_dir))


def sql_class_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle classes by mean combined MPG, with their mean fuel intensity."""
    return run_standard_statement(
        "class_benchmark", inputs.read_vehicles(spark, data_dir)
    )


def sql_manufacturer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manufacturers with at least three models by the mean of their model-year means."""
    return run_standard_statement(
        "manufacturer_benchmark", inputs.read_vehicles(spark, data_dir)
    )


def sql_displacement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three engine size segments by mean highway MPG and fuel intensity."""
    return run_standard_statement(
        "displacement_segments", inputs.read_vehicles(spark, data_dir)
    )


def manufacturer_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median-based and mean-based manufacturer rankings."""
    return benchmarks.manufacturer_rank_agreement(inputs.read_vehicles(spark, data_dir))


def manufacturer_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each manufacturer's ratings span many models or just one or two."""
    return benchmarks.manufacturer_breadth(inputs.read_vehicles(spark, data_dir))


def class_drivetrain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fuel intensity across classes and drivetrains, with subtotals."""
    return benchmarks.class_drivetrain_intensity(inputs.read_vehicles(spark, data_dir))


def city_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank vehicle classes under city-heavy and highway-heavy MPG weightings."""
    return benchmarks.city_weight_sensitivity(inputs.read_vehicles(spark, data_dir))


def approx_mpg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of combined MPG by year and class."""
    return sketches.estimate_mpg_quantiles(inputs.read_vehicles(spark, data_dir))


def displacement_highway_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression of highway MPG against engine size per year."""
    return engine_size.compute_correlation_and_fit(
        inputs.read_vehicles(spark, data_dir)
    )


def median_displacement_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-resistant median regression of highway MPG on engine size per year."""
    return engine_size.fit_median_regression(inputs.read_vehicles(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample per year for plotting engine size against highway MPG."""
    return engine_size.sample(inputs.read_vehicles(spark, data_dir))
