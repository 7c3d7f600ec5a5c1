"""Join and union helpers that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first

from fuelstats.workspace import checkpoint

MAX_BROADCAST_KEYS_SETTING = "spark.fuelstats.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 100_000


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of rows, one per key, to broadcast in a join."""
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that have at most one row per key, or one row each if there are no keys."""
    combined_df = union_by_name(summaries)
    value_columns = [name for name in combined_df.columns if name not in keys]
    aggregates = (first(name, ignorenulls=True).alias(name) for name in value_columns)
    return combined_df.groupBy(*keys).agg(*aggregates)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Join (``inner`` or ``left``) to a table with one row per key, without shuffling hot keys.

    The lookup's ``weight`` column holds the row count of each key. With a broadcast limit of N, a
    lookup of at most N keys is broadcast in full. Otherwise only the hot keys, those with more than
    1/N of the total weight, are broadcast. There are always fewer than N of them, and only
    low-frequency keys are left for the shuffle join.
    """
    limit = max_broadcast_keys(rows.sparkSession)
    keys = list(keys)
    lookup = checkpoint(lookup)
    key_count, total_weight = lookup.agg(count("*"), F.sum(weight)).first()
    if key_count <= limit:
        return rows.join(broadcast(lookup), keys, how)
    hot_lookup = broadcast(lookup.filter(col(weight) > total_weight / limit))
    non_skewed_df = rows.join(hot_lookup, keys, "left_anti")
    return rows.join(hot_lookup, keys).unionByName(
        non_skewed_df.join(lookup, keys, how)
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must be distinct and materialized.

    A small key set is broadcast. For a large one, rows are first counted per key so that hot keys
    can be kept out of the shuffle.
    """
    keys = keys_df.columns
    if keys_df.count() <= max_broadcast_keys(rows.sparkSession):
        return rows.join(broadcast(keys_df), keys, "left_semi").select(*rows.columns)
    counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .join(keys_df, keys, "left_semi")
    )
    return join_lookup(rows, counts, keys, weight="_rows").select(*rows.columns)
