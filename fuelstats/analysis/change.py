"""Estimate the change in fuel economy between two years and quantify its uncertainty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.analysis.pairing import (
    Years,
    get_comparison_years,
    value_in_year,
    no_pairs_error,
    pair_models,
)
from fuelstats.functions.numeric import round_half_even
from fuelstats.operators.bootstrap import DEFAULT_BOOTSTRAP, Bootstrap
from fuelstats.operators.distribution import Distribution, median, summarize
from fuelstats.operators.joins import merge_summaries, union_by_name
from fuelstats.operators.selection import Quantile
from fuelstats.operators.shift import hodges_lehmann
from fuelstats.operators.signed_rank import signed_rank_test
from fuelstats.operators.tally import count_rows, count_where, mean, count_by
from fuelstats.schema import FUEL_INTENSITY, MODEL, MODEL_YEAR
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

# Maps each metric to its model-year median column and the sign of an improvement.
METRICS = {
    "city": ("median_city_mpg", 1),
    "highway": ("median_highway_mpg", 1),
    "combined": ("median_combined_mpg", 1),
    "fuel_intensity": ("median_fuel_intensity", -1),
}

SHIFT_RESOLUTION_MPG = 1e-4

# Decomposition effects below this threshold are floating-point error.
_NEGLIGIBLE_EFFECT = 1e-12


def get_change_distribution(pairs: DataFrame, *keys: str) -> Distribution:
    """Return the distribution of ``change_mpg``, optionally grouped by ``keys``."""
    return Distribution.of(pairs, keys, ["change_mpg"])


def summarize_changes(
    changes: Distribution, improvement_sign: Column | int = 1
) -> DataFrame:
    """Compute the pair count, median change, and counts of improved, unchanged and declined models."""
    improvement = col("change_mpg") * improvement_sign
    return changes.summarize(
        paired_models=count_rows(),
        median_change_mpg=median("change_mpg"),
        models_improved=count_where(improvement > 0),
        models_unchanged=count_where(improvement == 0),
        models_declined=count_where(improvement < 0),
    )


def summarize_changes_with_test(
    changes: Distribution, improvement_sign: Column | int = 1
) -> DataFrame:
    """Extend :func:`summarize_changes` with the Wilcoxon signed-rank statistic and p-value."""
    test_result = signed_rank_test(changes).select(
        *changes.keys, "wilcoxon_statistic", "wilcoxon_pvalue"
    )
    return merge_summaries(
        summarize_changes(changes, improvement_sign), test_result, keys=changes.keys
    )


def compare_paired_models(
    model_years: DataFrame, years: Years, bootstrap: Bootstrap = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Return one row with the median paired change, confidence interval, counts and Wilcoxon test."""
    changes = get_change_distribution(pair_models(model_years, years))
    if changes.counts.isEmpty():
        raise no_pairs_error(years)
    return merge_summaries(
        summarize_changes_with_test(changes), bootstrap.interval(changes)
    ).select(
        lit(years.older).alias("older_year"),
        lit(years.newer).alias("newer_year"),
        "paired_models",
        "median_change_mpg",
        "ci_low",
        "ci_high",
        "models_improved",
        "models_unchanged",
        "models_declined",
        "wilcoxon_statistic",
        "wilcoxon_pvalue",
    )


def compare_two_years(
    vehicles: DataFrame, bootstrap: Bootstrap = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """:func:`paired_comparison` of ratings that must hold exactly two years, in one scan."""
    # Ratings with a null model key cannot be paired, but still count toward the two-year check.
    model_years = checkpoint(
        summarize(vehicles, MODEL_YEAR, median_combined_mpg=median("combined_mpg"))
    )
    return compare_paired_models(
        model_years.dropna(subset=MODEL), get_comparison_years(model_years), bootstrap
    )


def compute_bootstrap_medians(
    pairs: DataFrame, bootstrap: Bootstrap = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Compute the median change for each bootstrap ``replicate``."""
    medians = bootstrap.medians(get_change_distribution(pairs))
    return medians.withColumnRenamed("resample_median", "median_change_mpg")


def compute_change_by_manufacturer(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Summarize and test the change for each manufacturer with at least ``min_pairs`` pairs.

    P-values are not adjusted for multiple comparisons.
    """
    summary = summarize_changes_with_test(
        get_change_distribution(pairs, "manufacturer")
    )
    return summary.filter(col("paired_models") >= min_pairs)


def compute_change_by_class(
    vehicles: DataFrame, years: Years, bootstrap: Bootstrap = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Compute the median change and its confidence interval for each class.

    A model may be paired in more than one class.
    """
    model_years = compute_model_year_mpg(years.restrict(vehicles), within=["class"])
    changes = get_change_distribution(
        pair_models(model_years, years, ["class"]), "class"
    )
    summary = changes.summarize(
        paired_models=count_rows(), median_change_mpg=median("change_mpg")
    )
    return merge_summaries(summary, bootstrap.interval(changes), keys=["class"])


def compute_change_by_metric(model_years: DataFrame, years: Years) -> DataFrame:
    """Summarize the paired change and run the signed-rank test for each metric in ``METRICS``."""
    changes = [
        struct(
            lit(metric).alias("metric"),
            lit(improvement_sign).alias("better"),
            (
                value_in_year(years.newer, column) - value_in_year(years.older, column)
            ).alias("change_mpg"),
        )
        for metric, (column, improvement_sign) in METRICS.items()
    ]
    models = (
        years.restrict(model_years)
        .groupBy(*MODEL)
        .agg(array(*changes).alias("changes"))
    )
    pairs = models.select(inline("changes")).dropna(subset="change_mpg")
    summary = summarize_changes_with_test(
        get_change_distribution(pairs, "metric", "better"), col("better")
    )
    return summary.drop("better").withColumnRenamed(
        "median_change_mpg", "median_change"
    )


def estimate_shift(pairs: DataFrame) -> DataFrame:
    """Compute the Hodges-Lehmann estimate of the location shift that the signed-rank test detects."""
    estimate = hodges_lehmann(pairs, "change_mpg", SHIFT_RESOLUTION_MPG)
    return literal_table(
        pairs.sparkSession, [estimate], "paired_models bigint, shift_mpg double"
    )


def describe_pairs(pairs: DataFrame, years: Years) -> DataFrame:
    """Compute descriptive statistics for the pairs' MPG in each year and for the change."""
    rename_map = {
        "older_mpg": str(years.older),
        "newer_mpg": str(years.newer),
        "change_mpg": "change",
    }
    series_names = list(rename_map.values())
    unpivoted = checkpoint(
        pairs.withColumnsRenamed(rename_map).unpivot(
            [], series_names, "series", "value"
        )
    )
    basic_stats = unpivoted.groupBy("series").agg(
        count("*").alias("pairs"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    quartiles = {
        f"p{percent}": Quantile("value", percent / 100) for percent in (25, 50, 75)
    }
    all_series = literal_table(
        pairs.sparkSession, [[name] for name in series_names], "series string"
    )
    summary = merge_summaries(
        all_series,
        basic_stats,
        summarize(unpivoted, ["series"], **quartiles),
        keys=["series"],
    )
    stat_cols = ["mean", "std", "minimum", *quartiles, "maximum"]
    return summary.fillna({"pairs": 0}).select(
        "series",
        "pairs",
        *(round_half_even(col(name)).alias(name) for name in stat_cols),
    )


def compare_paired_and_pooled_change(vehicles: DataFrame, years: Years) -> DataFrame:
    """Return one row comparing the within-model change with three unpaired estimates."""
    ratings = Distribution.of(years.restrict(vehicles), MODEL_YEAR, ["combined_mpg"])
    medians = ratings.summarize(median_combined_mpg=median("combined_mpg"))
    model_years = checkpoint(medians.dropna(subset=MODEL))
    pairs = pair_models(model_years, years).withColumn("year", lit(years.newer))
    grains = {
        "pair": (pairs, "change_mpg"),
        "model": (model_years, "median_combined_mpg"),
        "configuration": (ratings.counts, "combined_mpg"),
    }
    value_counts = union_by_name(
        count_by(df, [lit(grain).alias("grain"), "year", col(column).alias("value")])
        for grain, (df, column) in grains.items()
    )
    stats = summarize(
        value_counts, ["grain", "year"], median=median("value"), mean=mean("value")
    )

    def get_stat(grain: str, stat_name: str, year: int) -> Column:
        return value_in_year(year, when(col("grain") == grain, col(stat_name)))

    def compute_stat_change(grain: str, stat_name: str) -> Column:
        change = get_stat(grain, stat_name, years.newer) - get_stat(
            grain, stat_name, years.older
        )
        return change.alias(f"{grain}_{stat_name}_change")

    return stats.agg(
        get_stat("pair", "median", years.newer).alias("paired_median_change"),
        compute_stat_change("model", "median"),
        compute_stat_change("configuration", "median"),
        compute_stat_change("configuration", "mean"),
    )


def decompose_class_mix(vehicles: DataFrame, years: Years) -> DataFrame:
    """Decompose the change in mean fuel intensity into within-class and class-mix effects.

    The effects across all classes sum to the total change (Kitagawa, 1955). The result is empty
    unless both years have ratings.
    """
    year_aggs = []
    for year_label, year in years._asdict().items():
        intensity = when(col("year") == year, col(FUEL_INTENSITY))
        year_aggs += [
            count(intensity).alias(year_label),
            avg(intensity).alias(f"{year_label}_gal"),
        ]
    class_stats = checkpoint(years.restrict(vehicles).groupBy("class").agg(*year_aggs))
    older_share, newer_share = (
        try_divide(year_label, class_stats.agg(F.sum(year_label)).scalar())
        for year_label in years._fields
    )
    older_gal = col("older_gal")
    newer_gal = col("newer_gal")

    def zero_if_negligible(effect: Column) -> Column:
        return when(F.abs(effect) >= _NEGLIGIBLE_EFFECT, effect).otherwise(0.0)

    avg_intensity = coalesce((older_gal + newer_gal) / 2, older_gal, newer_gal)
    return class_stats.select(
        "class",
        older_share.alias("older_share"),
        newer_share.alias("newer_share"),
        older_gal,
        newer_gal,
        zero_if_negligible(
            (older_share + newer_share) / 2 * (newer_gal - older_gal)
        ).alias("within_effect"),
        zero_if_negligible((newer_share - older_share) * avg_intensity).alias(
            "mix_effect"
        ),
    ).dropna(subset=["older_share", "newer_share"])
