"""Exact medians, quantiles and order statistics for groups of any size.

Rows are first aggregated into value counts. Groups that then fit in a single task use Spark's
percentile aggregate, and larger groups use :mod:`fuelstats.operators.selection`.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    last,
    lit,
    percentile,
    sequence,
    struct,
)

from fuelstats.operators import parcels
from fuelstats.operators.groups import GroupedRows, group_hash, max_group_rows
from fuelstats.operators.joins import merge_summaries, union_by_name
from fuelstats.operators.ordering import WEIGHT_BEFORE, with_running_total
from fuelstats.operators.partitioning import repartition_for_grouping
from fuelstats.operators.selection import Quantile, select_quantiles
from fuelstats.operators.tally import WEIGHT, count_rows, count_by


def median(column: str) -> Quantile:
    """Return the 0.5 quantile spec: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


@dataclass(frozen=True)
class Distribution:
    """Per-group frequency distribution of numeric columns."""

    groups: GroupedRows
    columns: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        *partial_aggs: Column
    ) -> Self:
        """Compute value counts in one pass; downstream operations do not rescan ``rows``.

        ``partial_aggs`` are additional per-value aggregates for :meth:`summarize` to finalize.
        """
        return cls(
            GroupedRows.of(count_by(rows, [*keys, *columns], *partial_aggs), keys),
            tuple(columns),
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.groups.keys

    @property
    def counts(self) -> DataFrame:
        """The value counts: grouping keys, value columns and ``WEIGHT``."""
        return self.groups.rows

    def summarize(self, **outputs: Quantile | Column) -> DataFrame:
        """Return one row per group with the named quantiles and aggregates of the value counts."""
        keys = self.keys

        def summarize_small_groups(counts: DataFrame) -> DataFrame:
            aggregates = (
                _as_aggregate(output).alias(name) for name, output in outputs.items()
            )
            if not keys:
                return counts.agg(*aggregates)
            # The counts are partitioned by value, so partial aggregation has nothing to combine and
            # they are shuffled first. Spark then sorts by the keys, which a leading hash speeds up.
            partitioned_df = counts.withColumn("_hash", group_hash(keys)).repartition(
                "_hash"
            )
            return partitioned_df.groupBy("_hash", *keys).agg(*aggregates).drop("_hash")

        def summarize_large_groups(counts: DataFrame) -> DataFrame:
            quantiles = {
                name: q for name, q in outputs.items() if isinstance(q, Quantile)
            }
            aggregates = [
                outputs[name].alias(name) for name in outputs if name not in quantiles
            ]
            summaries = [
                counts.groupBy(*keys).agg(count_rows().alias(WEIGHT), *aggregates)
            ]
            if quantiles:
                summaries.append(select_quantiles(counts, keys, quantiles))
            return merge_summaries(*summaries, keys=keys).select(*keys, *outputs)

        return self.groups.apply(summarize_small_groups, summarize_large_groups)

    def values_at(self, requests: DataFrame) -> DataFrame:
        """Add the value at each request's zero-based ``position`` in its group's sorted rows.

        Positions are partitioned into blocks of bounded size. Within a block, values and requests
        are sorted together, and each request gets the last value that starts at or before it.
        """
        block_size = lit(max_group_rows(requests.sparkSession))
        first_pos = col(WEIGHT_BEFORE)
        last_pos = first_pos + col(WEIGHT) - 1

        def get_block_id(position: Column) -> Column:
            return call_function("div", position, block_size)

        values = with_running_total(self.groups, self.columns, col(WEIGHT)).select(
            *self.keys,
            first_pos.alias("position"),
            struct(*self.columns).alias("_value"),
            explode(sequence(get_block_id(first_pos), get_block_id(last_pos))).alias(
                "_block"
            ),
        )
        is_request = col("_value").isNull()
        running_window = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy("position", is_request)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            union_by_name(
                [values, requests.withColumn("_block", get_block_id(col("position")))]
            )
            .withColumn("_found", last("_value", ignorenulls=True).over(running_window))
            .filter(is_request)
            .select(*requests.columns, "_found.*")
        )


def summarize(
    rows: DataFrame, keys: Sequence[str], **outputs: Quantile | Column
) -> DataFrame:
    """Compute exact quantiles per group, plus any aggregates over their columns' value counts."""
    columns = dict.fromkeys(
        q.column for q in outputs.values() if isinstance(q, Quantile)
    )
    return Distribution.of(rows, keys, list(columns)).summarize(**outputs)


def exact_group_quantiles(
    rows: DataFrame, keys: Sequence[str], count: str, **quantiles: Quantile
) -> DataFrame:
    """Return each group's exact quantiles, and its size in the column named by ``count``.

    Intended for materialized rows in small groups. Pre-aggregating into value counts barely shrinks
    such groups, so for a large table the raw rows are shuffled once, and only groups too large for
    a single task are pre-aggregated.
    """
    columns = [
        *keys,
        *dict.fromkeys(quantile.column for quantile in quantiles.values()),
    ]
    num_shards = (
        0 if WEIGHT in rows.columns else parcels.shard_count(rows.select(columns))
    )

    def summarize_raw(df: DataFrame) -> DataFrame:
        specs = {name: astuple(quantile) for name, quantile in quantiles.items()}
        return parcels.group_quantiles(df, keys, specs, num_shards).withColumnRenamed(
            WEIGHT, count
        )

    def summarize_via_counts(df: DataFrame) -> DataFrame:
        return summarize(df, keys, **{count: count_rows()}, **quantiles)

    if not num_shards:
        return summarize_via_counts(repartition_for_grouping(rows, columns))
    return GroupedRows.of_stored(rows.select(columns), keys).apply(
        summarize_raw, summarize_via_counts
    )


def _as_aggregate(output: Quantile | Column) -> Column:
    if isinstance(output, Quantile):
        return percentile(output.column, output.probability, col(WEIGHT))
    return output
