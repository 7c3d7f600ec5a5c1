"""Aggregate tested configurations to one observation per model and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_distinct

from fuelstats.operators.distribution import median, exact_group_quantiles, summarize
from fuelstats.operators.tally import count_rows
from fuelstats.schema import FUEL_INTENSITY, MODEL, MODEL_YEAR

# Maps each measure column to the name of its median column.
MEDIAN_NAMES = {
    "cty": "median_city_mpg",
    "hwy": "median_highway_mpg",
    "combined_mpg": "median_combined_mpg",
    FUEL_INTENSITY: "median_fuel_intensity",
    "displ": "median_displacement",
}
MPG_MEASURES = ("cty", "hwy", "combined_mpg")
ECONOMY_MEASURES = (*MPG_MEASURES, FUEL_INTENSITY)

# Minimum number of distinct models a manufacturer needs to be ranked.
MIN_MODELS = 3


def compute_model_year_medians(
    vehicles: DataFrame,
    measures: Sequence[str] = ECONOMY_MEASURES,
    within: Sequence[str] = (),
    is_materialized: bool = False,
) -> DataFrame:
    """Compute the configuration count and the exact median of each measure per model and year.

    ``within`` adds grouping columns, such as class. Rows with a null key are dropped.
    Set ``is_materialized`` when the input is cheap to rescan, to use one shuffle instead of two.
    """
    keys = [*within, *MODEL_YEAR]
    medians = {MEDIAN_NAMES[measure]: median(measure) for measure in measures}
    if is_materialized:
        return exact_group_quantiles(
            vehicles.dropna(subset=keys), keys, "configurations", **medians
        )
    return summarize(
        vehicles.dropna(subset=keys), keys, configurations=count_rows(), **medians
    )


def compute_model_year_mpg(
    vehicles: DataFrame, within: Sequence[str] = (), is_materialized: bool = False
) -> DataFrame:
    """Run :func:`compute_model_year_medians` on combined MPG, the only measure most analyses need."""
    return compute_model_year_medians(
        vehicles, ["combined_mpg"], within, is_materialized
    )


def compute_model_year_means(vehicles: DataFrame) -> DataFrame:
    """Compute mean combined MPG and displacement per model-year. Null keys form their own groups."""
    return vehicles.groupBy(*MODEL_YEAR).agg(
        avg("combined_mpg").alias("model_year_combined_mpg"),
        avg("displ").alias("model_year_displacement"),
    )


def qualifying_manufacturers(
    df: DataFrame, min_models: int = MIN_MODELS, by: Sequence[str] = ()
) -> DataFrame:
    """Return manufacturers with at least ``min_models`` distinct models, regardless of test count."""
    return (
        df.dropna(subset=MODEL)
        .groupBy(*by, "manufacturer")
        .agg(count_distinct("model").alias("distinct_models"))
        .filter(col("distinct_models") >= min_models)
    )
