"""Frequency tables (distinct rows with their counts) and weighted aggregates over them.

Counting uses map-side aggregation and includes the values in the shuffle key. A skewed group, such
as one with a third of all rows, is therefore spread across the cluster and reduced to its distinct
values before any single task processes it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

# The number of input rows that a frequency table row represents.
WEIGHT = "_weight"


def count_by(
    df: DataFrame, columns: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Count rows by ``columns``. The input may itself be a finer-grained frequency table."""
    weight = F.sum(WEIGHT) if WEIGHT in df.columns else count("*")
    return df.groupBy(*columns).agg(weight.alias(WEIGHT), *extra_aggs)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def count_rows() -> Column:
    """Count the input rows represented by a frequency table."""
    return total(WEIGHT)


def count_where(condition: Column) -> Column:
    """Count the input rows represented by a frequency table that match ``condition``."""
    return total(when(condition, col(WEIGHT)))


def mean(value: Column | str) -> Column:
    """Compute the weighted mean over a frequency table. ``value`` must not contain nulls."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(value * col(WEIGHT)) / F.sum(WEIGHT)
