"""Analyze the relationship between highway MPG and engine displacement by year."""

from pyspark.sql import DataFrame

from fuelstats.operators import lines
from fuelstats.operators.sampling import sample_per_series


def select_displacement_points(vehicles: DataFrame) -> DataFrame:
    """Select the year, displacement and highway MPG of each configuration."""
    return vehicles.select("year", "displ", "hwy")


def sample(vehicles: DataFrame, size: int = 2_000, seed: int = 42) -> DataFrame:
    """Draw a reproducible uniform sample of ``size`` points per year for plotting."""
    return sample_per_series(vehicles, "year", ["displ", "hwy"], size, seed)


def compute_correlation_and_fit(vehicles: DataFrame) -> DataFrame:
    """Compute the linear correlation, rank correlation and least-squares fit for each year."""
    return lines.compute_correlations(vehicles, "year", "displ", "hwy")


def fit_median_regression(vehicles: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line for each year. The fit is robust to outliers."""
    return lines.median_lines(vehicles, "year", "displ", "hwy")
