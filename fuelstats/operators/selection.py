"""Exact quantiles without sorting, for groups with too many distinct values for one task.

Each pass splits the value range around a target position into buckets, counts the rows per bucket,
and keeps the bucket containing that position. Only the counts are shuffled. Each pass narrows the
range by a factor of thousands, so it converges to a single value in a few passes.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from fuelstats.operators.groups import max_group_rows
from fuelstats.operators.joins import join_lookup
from fuelstats.operators.tally import WEIGHT
from fuelstats.workspace import checkpoint

_MAX_BUCKETS = 8_192


@dataclass(frozen=True)
class Quantile:
    """The value at position ``probability * (n - 1)`` of a sorted column, linearly interpolated."""

    column: str
    probability: float


def select_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute named quantiles per group from a materialised frequency table of finite values."""
    columns = sorted({quantile.column for quantile in quantiles.values()})
    values = (
        counts.unpivot([*keys, WEIGHT], columns, "_column", "_value")
        .dropna(subset="_value")
        .select(struct(*keys, "_column").alias("series"), "_value", WEIGHT)
    )
    initial_ranges = values.groupBy("series").agg(
        *_range_aggregates(), F.sum(WEIGHT).alias("n")
    )
    ranges = checkpoint(initial_ranges.withColumn("before", lit(0).cast("bigint")))
    while not ranges.filter("low < high").isEmpty():
        ranges = checkpoint(
            _split_into_buckets(ranges, values).filter(
                _contains_any_quantile(quantiles.values())
            )
        )
    grouped = ranges.groupBy(*(col("series")[key].alias(key) for key in keys))
    return grouped.agg(
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        count("*").alias("entries"),
        F.sum(WEIGHT).alias("size"),
    ]


def _split_into_buckets(ranges: DataFrame, values: DataFrame) -> DataFrame:
    """Split each range into subranges, using one bucket per value if it has few entries."""
    num_buckets = max(2, min(_MAX_BUCKETS, max_group_rows(values.sparkSession)))
    value = col("_value")
    low = col("low")
    high = col("high")
    # A series has at most two ranges per quantile.
    ranges_by_series = ranges.groupBy("series", "n").agg(
        collect_list(struct("low", "high", "entries", "before")).alias("spans")
    )
    bucket = when((col("entries") <= num_buckets) | (low == high), value).otherwise(
        floor((value - low) / (high - low) * num_buckets)
    )
    running_total = F.sum("size").over(
        Window.partitionBy("series", "before").orderBy("cell")
    )
    return (
        join_lookup(values, ranges_by_series, ["series"], weight="n")
        .select("series", "n", value, WEIGHT, inline("spans"))
        .filter(value.between(low, high))
        .groupBy("series", "n", "before", bucket.alias("cell"))
        .agg(*_range_aggregates())
        .withColumn("before", col("before") + running_total - col("size"))
    )


def _quantile_position(quantile: Quantile) -> Column:
    """Return the quantile's position in a range's series, or null for another column's series."""
    position = quantile.probability * (col("n") - 1)
    return when(col("series._column") == quantile.column, position)


def _contains_position(position: Column) -> Column:
    return position.between(col("before"), col("before") + col("size") - 1)


def _contains_any_quantile(quantiles: Iterable[Quantile]) -> Column:
    positions = (
        round_fn(_quantile_position(quantile))
        for quantile in quantiles
        for round_fn in (floor, ceil)
    )
    return reduce(operator.or_, map(_contains_position, positions))


def _interpolate_quantile(quantile: Quantile) -> Column:
    position = _quantile_position(quantile)
    low_value = F.max(when(_contains_position(floor(position)), col("low")))
    high_value = F.max(when(_contains_position(ceil(position)), col("low")))
    fraction = F.max(position - floor(position))
    return when(low_value == high_value, low_value).otherwise(
        (1 - fraction) * low_value + fraction * high_value
    )
