"""Compare years, classes, drivetrains and manufacturers by their fuel economy.

Classes and drivetrains are compared over configurations; years and manufacturers over model-years.
Ties are broken by name, so results do not depend on how the data is partitioned. Functions that
take ``by`` process each group of those columns independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, grouping, inline, lit, struct

from fuelstats.analysis.model_years import (
    ECONOMY_MEASURES,
    MEDIAN_NAMES,
    MIN_MODELS,
    MPG_MEASURES,
    qualifying_manufacturers,
)
from fuelstats.errors import UnsuitableDataError
from fuelstats.functions import economy
from fuelstats.functions.numeric import round_off_noise
from fuelstats.operators.distribution import Distribution, median, summarize
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.joins import merge_summaries
from fuelstats.operators.ordering import TieMethod, with_row_number, with_rank
from fuelstats.operators.selection import Quantile
from fuelstats.operators.tally import WEIGHT, count_rows, mean, count_by
from fuelstats.schema import FUEL_INTENSITY, MODEL, MODEL_YEAR
from fuelstats.workspace import checkpoint

# City driving percentages, from all highway to all city, including the standard mix.
CITY_PERCENTS = (0, 25, economy.CITY_PERCENT, 75, 100)


def compute_yearly_medians(model_years: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each year's model count and the median of the model-year medians for each measure."""
    medians = _median_aggregates(ECONOMY_MEASURES)
    return summarize(model_years, [*by, "year"], models=count_rows(), **medians)


def compute_group_medians(
    vehicles: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the observation count and median combined MPG for each non-null value of ``key``."""
    return summarize(
        vehicles.dropna(subset=key),
        [*by, key],
        observations=count_rows(),
        median_combined_mpg=median("combined_mpg"),
    )


def class_medians(vehicles: DataFrame) -> DataFrame:
    """Compute median combined MPG per class, with ``position`` ordered by descending MPG."""
    return with_row_number(
        compute_group_medians(vehicles, "class"), [desc("median_combined_mpg"), "class"]
    )


def compute_drivetrain_medians(vehicles: DataFrame) -> DataFrame:
    """Compute median combined MPG per drivetrain, with ``position`` ordered by ascending MPG."""
    return with_row_number(
        compute_group_medians(vehicles, "drv"), ["median_combined_mpg", "drv"]
    )


def compute_manufacturer_scores(
    model_years: DataFrame, min_models: int = MIN_MODELS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the medians of the model-year medians for each qualifying manufacturer."""
    keys = [*by, "manufacturer"]
    medians = _median_aggregates(MPG_MEASURES)
    scores = summarize(
        model_years, keys, model_year_observations=count_rows(), **medians
    )
    return qualifying_manufacturers(model_years, min_models, by).join(scores, keys)


def manufacturer_medians(
    model_years: DataFrame, min_models: int = MIN_MODELS
) -> DataFrame:
    """Rank qualifying manufacturers by the median of their model-year medians."""
    qualified = compute_manufacturer_scores(checkpoint(model_years), min_models)
    return with_row_number(qualified, [desc("median_combined_mpg"), "manufacturer"])


def find_leaders(
    classes: DataFrame, manufacturers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Find the most and least efficient classes and the top manufacturer, each null if absent."""
    score = col("median_combined_mpg")

    def build_leader_aggs(
        output_col: str, name_col: str, sort_key: Column
    ) -> list[Column]:
        leader = F.min(struct(sort_key.alias("order"), name_col, score.alias("score")))
        return [
            leader[name_col].alias(output_col),
            leader["score"].alias(f"{output_col}_median_mpg"),
        ]

    class_extremes = classes.groupBy(*by).agg(
        *build_leader_aggs("most_efficient_class", "class", -score),
        *build_leader_aggs("least_efficient_class", "class", score),
    )
    top_manufacturer = manufacturers.groupBy(*by).agg(
        *build_leader_aggs("top_manufacturer", "manufacturer", -score)
    )
    return merge_summaries(class_extremes, top_manufacturer, keys=by)


def get_efficiency_leaders(
    classes: DataFrame, manufacturers: DataFrame, min_models: int = MIN_MODELS
) -> DataFrame:
    """Return the single :func:`find_leaders` row, raising if it lacks a class or manufacturer.

    ``min_models`` is only used in the error message.
    """
    leaders = checkpoint(find_leaders(classes, manufacturers))
    require_leaders(leaders.first(), min_models)
    return leaders


def require_leaders(leaders: Row, min_models: int) -> None:
    """Validate that a :func:`find_leaders` row contains a manufacturer and a class."""
    if leaders["top_manufacturer"] is None:
        raise UnsuitableDataError(
            f"Every manufacturer has fewer than {min_models} distinct models"
        )
    if leaders["most_efficient_class"] is None:
        raise UnsuitableDataError("No clean rating has a vehicle class")


def manufacturer_rank_agreement(
    vehicles: DataFrame, min_models: int = MIN_MODELS
) -> DataFrame:
    """Rank qualifying manufacturers by median and by mean MPG, and compute the rank difference."""
    model_years = checkpoint(
        summarize(
            vehicles.dropna(subset=MODEL),
            MODEL_YEAR,
            median_mpg=median("combined_mpg"),
            mean_mpg=mean("combined_mpg"),
        )
    )
    scores = Distribution.of(
        model_years,
        ["manufacturer"],
        ["median_mpg"],
        F.sum("mean_mpg").alias("sum_of_means"),
    ).summarize(
        median_score=median("median_mpg"),
        mean_score=F.sum("sum_of_means") / count_rows(),
    )
    qualified = qualifying_manufacturers(model_years, min_models)
    candidates = GroupedRows.of(scores.join(qualified, "manufacturer", "left_semi"))
    median_ranked = with_rank(
        candidates, "median_rank", -round_off_noise("median_score")
    )
    ranked = with_rank(
        candidates.with_rows(median_ranked), "mean_rank", -round_off_noise("mean_score")
    )
    return ranked.withColumn("rank_gap", col("mean_rank") - col("median_rank"))


def manufacturer_breadth(
    vehicles: DataFrame, min_models: int = MIN_MODELS
) -> DataFrame:
    """Compute each manufacturer's model count and its most tested model's share of ratings."""
    model_counts = count_by(vehicles.dropna(subset=MODEL), MODEL)
    return model_counts.groupBy("manufacturer").agg(
        count_rows().alias("configurations"),
        count("*").alias("distinct_models"),
        F.min(struct(-col(WEIGHT), "model"))["model"].alias("largest_model"),
        (F.max(WEIGHT) / count_rows()).alias("largest_model_share"),
        (count("*") >= min_models).alias("qualifies"),
    )


def class_drivetrain_intensity(vehicles: DataFrame) -> DataFrame:
    """Compute fuel intensity by class and drivetrain, with subtotals and ratios to the overall mean."""
    non_null_ratings = vehicles.dropna(subset=["class", "drv"])
    value_counts = checkpoint(
        count_by(non_null_ratings, ["class", "drv", FUEL_INTENSITY])
    )
    levels = [["class", "drv"], ["class"], ["drv"], []]
    level_names = lit(["_".join(level) or "all" for level in levels])
    level_index = 2 * grouping("class") + grouping("drv")
    counts_by_level = value_counts.groupingSets(
        [[*level, FUEL_INTENSITY] for level in levels], "class", "drv", FUEL_INTENSITY
    ).agg(level_names[level_index].alias("level"), count_rows().alias(WEIGHT))
    summary = summarize(
        counts_by_level,
        ["level", "class", "drv"],
        observations=count_rows(),
        avg_gal_per_100mi=mean(FUEL_INTENSITY),
        median_gal_per_100mi=median(FUEL_INTENSITY),
    )
    overall_mean = value_counts.agg(mean(FUEL_INTENSITY)).scalar()
    return summary.withColumn(
        "intensity_ratio", col("avg_gal_per_100mi") / overall_mean
    )


def city_weight_sensitivity(
    vehicles: DataFrame, city_percents: Sequence[int] = CITY_PERCENTS
) -> DataFrame:
    """Compute each class's median MPG and dense rank for each city driving percentage."""
    scenarios = [
        struct(
            lit(percent).alias("city_percent"),
            economy.combined_mpg(percent).alias("mpg"),
        )
        for percent in city_percents
    ]
    rating_counts = count_by(vehicles.dropna(subset="class"), ["class", "cty", "hwy"])
    scenario_ratings = rating_counts.select("class", WEIGHT, inline(array(*scenarios)))
    medians = summarize(
        scenario_ratings, ["city_percent", "class"], median_mpg=median("mpg")
    )
    by_scenario = GroupedRows.of(medians, ["city_percent"])
    return with_rank(
        by_scenario, "efficiency_rank", -round_off_noise("median_mpg"), TieMethod.DENSE
    )


def _median_aggregates(measures: Sequence[str]) -> dict[str, Quantile]:
    return {
        MEDIAN_NAMES[measure]: median(MEDIAN_NAMES[measure]) for measure in measures
    }
