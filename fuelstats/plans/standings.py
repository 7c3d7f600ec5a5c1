"""Benchmark tables shared by the charts and the metrics document."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from fuelstats.analysis import benchmarks
from fuelstats.analysis.model_years import (
    ECONOMY_MEASURES,
    MEDIAN_NAMES,
    MIN_MODELS,
    MPG_MEASURES,
)
from fuelstats.operators.distribution import median, exact_group_quantiles
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.parcels import sharded_count_by
from fuelstats.schema import MODEL, MODEL_YEAR
from fuelstats.session import run_concurrently
from fuelstats.workspace import checkpoint


@dataclass(frozen=True)
class MedianBenchmarks:
    """Median-based benchmarks of clean ratings, computed overall or per ``by`` group.

    ``kinds`` is a frequency table of MPG by class and drivetrain. ``model_years`` holds the medians
    per model and year, including those with a null name. The other tables derive from these two.
    """

    by: tuple[str, ...]
    min_models: int
    kinds: DataFrame
    model_years: DataFrame
    years: DataFrame
    classes: DataFrame
    manufacturers: DataFrame

    @classmethod
    def of(
        cls,
        vehicles_df: DataFrame,
        min_models: int = MIN_MODELS,
        by: Sequence[str] = (),
    ) -> Self:
        """Compute benchmarks from materialised ratings in two to four scans of a few columns."""
        spark = vehicles_df.sparkSession
        group_keys = [*by, *MODEL_YEAR]
        mpg_counts_df = GroupedRows.of(
            sharded_count_by(vehicles_df, [*by, "class", "drv", *MPG_MEASURES]), by
        ).rows
        medians = {
            MEDIAN_NAMES[measure]: median(measure) for measure in ECONOMY_MEASURES
        }
        model_years_df = checkpoint(
            exact_group_quantiles(vehicles_df, group_keys, "configurations", **medians)
        )
        named_models_df = model_years_df.dropna(subset=MODEL)
        tables = run_concurrently(
            spark,
            lambda: benchmarks.compute_yearly_medians(named_models_df, by),
            lambda: benchmarks.compute_group_medians(mpg_counts_df, "class", by),
            lambda: checkpoint(
                benchmarks.compute_manufacturer_scores(named_models_df, min_models, by)
            ),
        )
        return cls(tuple(by), min_models, mpg_counts_df, model_years_df, *tables)
