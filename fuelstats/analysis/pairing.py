"""Pair each model's ratings across two years to control for changes in the model mix."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from fuelstats.errors import UnsuitableDataError
from fuelstats.functions.economy import efficiency_band
from fuelstats.operators.tally import total
from fuelstats.schema import MODEL
from fuelstats.workspace import checkpoint


class Years(NamedTuple):
    """The two model years of a comparison."""

    older: int
    newer: int

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these two years."""
        return df.filter(col("year").isin(*self))


def get_comparison_years(vehicles: DataFrame) -> Years:
    """Return the dataset's distinct years, raising unless there are exactly two."""
    return two_years(
        sorted(year for (year,) in vehicles.select("year").distinct().collect())
    )


def two_years(years: list[int]) -> Years:
    """Convert a sorted list to :class:`Years`, raising unless it has exactly two elements."""
    if len(years) != 2:
        raise UnsuitableDataError(
            f"Pairing needs exactly two years; the clean rows hold {years}"
        )
    return Years(*years)


def value_in_year(year: int, value: Column | str) -> Column:
    """Build an aggregate expression that returns ``value`` for ``year``, or null if absent.

    Assumes each group has at most one row per year.
    """
    return F.max(
        when(col("year") == year, col(value) if isinstance(value, str) else value)
    )


def pivot_by_year(model_years: DataFrame, years: Years) -> DataFrame:
    """Pivot each model's median combined MPG to one column per year, null where it was not rated."""
    year_cols = (
        value_in_year(year, "median_combined_mpg").alias(f"mpg_{year}")
        for year in years
    )
    return years.restrict(model_years).groupBy(*MODEL).agg(*year_cols)


def pair_models(
    model_years: DataFrame,
    years: Years,
    within: Sequence[str] = (),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return the models rated in both years, with ``older_mpg``, ``newer_mpg`` and ``change_mpg``.

    ``within`` adds grouping columns, and ``extras`` adds aggregates over each pair's two rows.
    """
    older_mpg, newer_mpg = (
        value_in_year(year, "median_combined_mpg") for year in years
    )
    return (
        years.restrict(model_years)
        .groupBy(*within, *MODEL)
        .agg(
            older_mpg.alias("older_mpg"),
            newer_mpg.alias("newer_mpg"),
            (newer_mpg - older_mpg).alias("change_mpg"),
            *extras,
        )
        .dropna(subset="change_mpg")
    )


def require_pairs(pairs: DataFrame, years: Years) -> DataFrame:
    """Checkpoint and return ``pairs``, raising if it is empty."""
    pairs = checkpoint(pairs)
    if pairs.isEmpty():
        raise no_pairs_error(years)
    return pairs


def no_pairs_error(years: Years) -> UnsuitableDataError:
    """Build the error for two years that have no model in common."""
    return UnsuitableDataError(
        f"No model occurs in both {years.older} and {years.newer}"
    )


def panel_balance(vehicles: DataFrame, years: Years) -> DataFrame:
    """Count the models and configurations that pairing retains and drops, per manufacturer."""
    year_col = col("year")
    model_counts = (
        years.restrict(vehicles)
        .dropna(subset=MODEL)
        .groupBy(*MODEL)
        .agg(
            *(
                count_if(year_col == year).alias(year_label)
                for year_label, year in years._asdict().items()
            )
        )
    )
    older_count = col("older")
    newer_count = col("newer")
    is_paired = (older_count > 0) & (newer_count > 0)
    return model_counts.groupBy("manufacturer").agg(
        count_if(is_paired).alias("models_paired"),
        count_if(newer_count == 0).alias("models_older_only"),
        count_if(older_count == 0).alias("models_newer_only"),
        F.sum(older_count).alias("configurations_older"),
        F.sum(newer_count).alias("configurations_newer"),
        total(when(~is_paired, older_count + newer_count)).alias(
            "configurations_unpaired"
        ),
    )


def get_most_changed_models(pairs: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` pairs with the largest MPG change in each ``direction``.

    Spark applies the limit within each partition before it shuffles for the window.
    """
    change = col("change_mpg")
    rank_window = Window.partitionBy("direction").orderBy(F.abs(change).desc(), *MODEL)
    return (
        pairs.filter(change != 0)
        .withColumn("direction", when(change > 0, "improved").otherwise("declined"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("direction", "position", *pairs.columns)
    )


def band_transitions(pairs: DataFrame) -> DataFrame:
    """Count the pairs in each efficiency band transition, with their share of the older band."""
    transitions = pairs.groupBy(
        efficiency_band(col("older_mpg")).alias("older_band"),
        efficiency_band(col("newer_mpg")).alias("newer_band"),
    ).agg(count("*").alias("models"))
    older_band_total = F.sum("models").over(Window.partitionBy("older_band"))
    return transitions.withColumn("share", col("models") / older_band_total)
