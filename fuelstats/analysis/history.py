"""Multi-year fuel economy trends on an unbalanced panel: models may enter, exit or skip years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    exp,
    inline,
    log,
    struct,
    when,
)

from fuelstats.analysis.change import (
    summarize_changes,
    get_change_distribution,
    summarize_changes_with_test,
)
from fuelstats.analysis.model_years import (
    MIN_MODELS,
    compute_model_year_mpg,
    qualifying_manufacturers,
)
from fuelstats.functions.economy import EFFICIENCY_BANDS
from fuelstats.functions.numeric import NOISE, round_off_noise
from fuelstats.operators.distribution import median, summarize
from fuelstats.operators.fixed_effects import period_effects
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.joins import join_lookup
from fuelstats.operators.ordering import top_n_per_group, with_rank
from fuelstats.operators.selection import Quantile
from fuelstats.operators.tally import count_rows
from fuelstats.schema import MODEL, MODEL_YEARS
from fuelstats.workspace import checkpoint


def efficiency_band_mix(vehicles: DataFrame) -> DataFrame:
    """Compute configuration counts and shares by year and efficiency band, including empty bands."""
    bands = list(EFFICIENCY_BANDS)
    band_counts = (
        count_if(col("efficiency_band") == band).alias(band) for band in bands
    )
    return (
        vehicles.groupBy("year")
        .agg(count("*").alias("in_year"), *band_counts)
        .unpivot(["year", "in_year"], bands, "efficiency_band", "configurations")
        .withColumn("share", col("configurations") / col("in_year"))
        .drop("in_year")
    )


def consecutive_year_comparison(model_years: DataFrame) -> DataFrame:
    """Summarize and test paired year-over-year changes. Models are not paired across gaps."""
    mpg = col("median_combined_mpg")
    prev_year_window = Window.partitionBy(*MODEL).orderBy("year").rangeBetween(-1, -1)
    yoy_changes = model_years.select(
        col("year").alias("newer_year"),
        (mpg - F.max(mpg).over(prev_year_window)).alias("change_mpg"),
    )
    return summarize_changes_with_test(
        get_change_distribution(yoy_changes.dropna(subset="change_mpg"), "newer_year")
    )


def year_pair_changes(model_years: DataFrame) -> DataFrame:
    """Summarize the paired change for every pair of years with a model in common.

    A model has at most one row for each of the 51 valid years, however often it was tested, so each
    row pairs with at most 50 earlier ones and the cost is linear in the number of models.
    """
    mpg = col("median_combined_mpg")
    prior_years_window = (
        Window.partitionBy(*MODEL)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    older_struct = struct(col("year").alias("older_year"), mpg.alias("older_mpg"))
    pairs = (
        model_years.withColumn(
            "earlier", collect_list(older_struct).over(prior_years_window)
        )
        .select(col("year").alias("newer_year"), mpg, inline("earlier"))
        .withColumn("change_mpg", mpg - col("older_mpg"))
    )
    return summarize_changes(get_change_distribution(pairs, "older_year", "newer_year"))


def manufacturer_yearly_ranks(
    model_years: DataFrame, min_models: int = MIN_MODELS
) -> DataFrame:
    """Rank qualifying manufacturers within each year and include the previous year's rank."""
    model_years = checkpoint(model_years)
    scores = summarize(
        model_years,
        ["year", "manufacturer"],
        models=count_rows(),
        median_combined_mpg=median("median_combined_mpg"),
    )
    qualified = qualifying_manufacturers(model_years, min_models)
    by_year = GroupedRows.of(
        scores.join(qualified, "manufacturer", "left_semi"), ["year"]
    )
    prev_year_window = (
        Window.partitionBy("manufacturer").orderBy("year").rangeBetween(-1, -1)
    )
    return with_rank(
        by_year, "efficiency_rank", -round_off_noise("median_combined_mpg")
    ).select(
        *scores.columns,
        "efficiency_rank",
        F.max("efficiency_rank").over(prev_year_window).alias("previous_rank"),
    )


def get_top_models_per_class(vehicles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most efficient models per year and class. Ties may add extra rows."""
    keys = ["year", "class"]
    candidates = compute_model_year_mpg(vehicles, within=["class"]).select(
        *keys, *MODEL, "configurations", "median_combined_mpg"
    )
    sort_key = -round_off_noise("median_combined_mpg")
    return top_n_per_group(candidates, keys, "efficiency_rank", sort_key, top_n)


def rating_outliers(vehicles: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Find ratings outside Tukey's fences for their year and class, labeled low or high in ``side``.

    The fences are ``Q1 - iqr_factor * IQR`` and ``Q3 + iqr_factor * IQR`` of combined MPG.
    """
    keys = ["year", "class"]
    ratings_with_class = vehicles.dropna(subset="class")
    mpg = col("combined_mpg")
    q1 = col("q1")
    q3 = col("q3")
    fences = summarize(
        ratings_with_class,
        keys,
        ratings=count_rows(),
        q1=Quantile("combined_mpg", 0.25),
        q3=Quantile("combined_mpg", 0.75),
    ).withColumns(
        {
            "lower_fence": q1 - iqr_factor * (q3 - q1),
            "upper_fence": q3 + iqr_factor * (q3 - q1),
        }
    )
    too_low = col("lower_fence") - mpg > NOISE
    too_high = mpg - col("upper_fence") > NOISE
    return (
        join_lookup(ratings_with_class, fences, keys, weight="ratings")
        .filter(too_low | too_high)
        .withColumn("side", when(too_low, "low").otherwise("high"))
        .select(*vehicles.columns, "lower_fence", "upper_fence", "side")
    )


def fit_model_year_effects(model_years: DataFrame) -> DataFrame:
    """Estimate a yearly efficiency index that controls for changes in the model mix.

    Fits log MPG with model and year fixed effects. The year with the most models is the baseline,
    with an index of 100.
    """
    panel = model_years.withColumn("log_mpg", log("median_combined_mpg"))
    return period_effects(panel, MODEL, "year", "log_mpg", MODEL_YEARS).select(
        "year",
        col("units").alias("models"),
        (100 * exp("effect")).alias("efficiency_index"),
    )
