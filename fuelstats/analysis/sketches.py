"""Approximate aggregates from mergeable sketches that scan once and shuffle fixed-size summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from fuelstats.operators.joins import union_by_name
from fuelstats.operators.tally import total
from fuelstats.schema import MODEL, RATING_COLUMNS
from fuelstats.workspace import checkpoint

PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_mpg_quantiles(
    vehicles: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate combined MPG quantiles per year and class.

    ``rank_error`` is the maximum rank error, as a fraction of the group's row count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("combined_mpg", probabilities, round(1 / rank_error))
    return (
        vehicles.dropna(subset="class")
        .groupBy("year", "class")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "approx_combined_mpg"))
        .withColumn("percent", lit(list(percentiles))[col("index")])
        .select("year", "class", "percent", "observations", "approx_combined_mpg")
    )


def estimate_distinct_counts(vehicles: DataFrame) -> DataFrame:
    """Estimate distinct counts of manufacturers, models and ratings, per year and overall.

    The overall row has a null year. It merges the yearly sketches, so a model that appears in
    several years is counted once.
    """
    # xxhash64 skips nulls, so include per-column null flags in each rating's hash.
    null_flags = [isnull(name) for name in RATING_COLUMNS]
    hashes = {
        "approx_manufacturers": _hash_if_complete(["manufacturer"]),
        "approx_models": _hash_if_complete(MODEL),
        "approx_ratings": xxhash64(*RATING_COLUMNS, *null_flags),
    }
    sketches = (
        hll_sketch_agg(key, _REGISTER_BITS).alias(name) for name, key in hashes.items()
    )
    yearly_sketches = checkpoint(
        vehicles.groupBy("year").agg(count("*").alias("rows"), *sketches)
    )
    estimates = [
        total("rows").alias("configurations"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in hashes
        ),
    ]
    return union_by_name(
        [
            yearly_sketches.groupBy("year").agg(*estimates),
            yearly_sketches.agg(*estimates),
        ]
    )


def _hash_if_complete(columns: Sequence[str]) -> Column:
    return when(concat(*columns).isNotNull(), xxhash64(*columns))
