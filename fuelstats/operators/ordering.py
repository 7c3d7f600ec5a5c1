"""Running totals, row numbers and ranks within groups of any size."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lit,
    row_number,
    spark_partition_id,
)

from fuelstats.operators.groups import GroupedRows, group_key
from fuelstats.operators.joins import join_lookup
from fuelstats.workspace import checkpoint

WEIGHT_BEFORE = "_weight_before"

SortOrder = Sequence[Column | str]


class TieMethod(Enum):
    """How ties are ranked. Each value shows the ranks of two tied rows followed by a third."""

    GAPS = "1, 1, 3"
    DENSE = "1, 1, 2"
    AVERAGE = "1.5, 1.5, 3"


def with_running_total(
    groups: GroupedRows, order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add the total weight of the preceding rows in each group as ``WEIGHT_BEFORE``.

    ``order_by`` must be unique within a group. Oversized groups are range-partitioned; a row's
    total is then its running total within the partition plus the total of earlier partitions.
    """
    keys = groups.keys

    def sum_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(WEIGHT_BEFORE, _preceding_sum(weight, keys, order_by))

    def sum_distributed(df: DataFrame) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartitionByRange(
            num_partitions, *keys, *order_by
        ).withColumns({"_range": spark_partition_id(), "_group": group_key(keys)})
        # Checkpoint so that both sides of the join see the same range boundaries.
        partitioned = checkpoint(partitioned)
        partition_keys = ["_range", "_group"]
        offsets = (
            partitioned.groupBy(*partition_keys)
            .agg(F.sum(weight).alias("_sum"))
            .select(
                *partition_keys,
                _preceding_sum(col("_sum"), ["_group"], ["_range"]).alias("_offset")
            )
        )
        weight_before = col("_offset") + _preceding_sum(
            weight, partition_keys, order_by
        )
        return (
            partitioned.join(offsets, partition_keys)
            .repartitionById(num_partitions, col("_range"))
            .select(*df.columns, weight_before.alias(WEIGHT_BEFORE))
        )

    return groups.apply(sum_with_window, sum_distributed)


def with_row_number(
    df: DataFrame, order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. ``order_by`` must have no ties."""
    cumulative = with_running_total(GroupedRows.of(df, keys), order_by, lit(1))
    return cumulative.select(*df.columns, (col(WEIGHT_BEFORE) + 1).alias("position"))


def with_rank(
    groups: GroupedRows,
    rank_col: str,
    score: Column,
    ties: TieMethod = TieMethod.GAPS,
    weight: str | None = None,
) -> DataFrame:
    """Add the 1-based ascending rank of ``score`` within each group.

    If given, the ``weight`` column holds each row's frequency. Oversized groups rank their distinct
    scores and join the result back, so any number of rows may tie.
    """
    keys = groups.keys
    row_weight = col(weight) if weight else lit(1)

    def compute_rank(preceding_count: Column, tie_count: Column) -> Column:
        return (
            preceding_count + (tie_count + 1) / 2
            if ties is TieMethod.AVERAGE
            else preceding_count + 1
        )

    def rank_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("_score")
        if ties is TieMethod.DENSE:
            return df.withColumn(rank_col, dense_rank().over(window).cast("bigint"))
        tie_count = F.sum(row_weight).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return df.withColumn(
            rank_col,
            compute_rank(F.sum(row_weight).over(window) - tie_count, tie_count),
        )

    def rank_distributed(df: DataFrame) -> DataFrame:
        score_counts = df.groupBy(*keys, "_score").agg(
            F.sum(row_weight).alias("_tied"), count("*").alias("_rows")
        )
        increment = lit(1) if ties is TieMethod.DENSE else col("_tied")
        cumulative = with_running_total(
            GroupedRows.of(score_counts, keys), ["_score"], increment
        )
        ranks = cumulative.withColumn(
            rank_col, compute_rank(col(WEIGHT_BEFORE), col("_tied"))
        )
        return _join_ranks(df, ranks, keys, rank_col)

    scored = groups.with_rows(groups.rows.withColumn("_score", score))
    return scored.apply(rank_with_window, rank_distributed).drop("_score")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], rank_col: str, score: Column, places: int
) -> DataFrame:
    """Return each group's rows with rank <= ``places``, by ascending ``score`` with gaps for ties.

    At most ``places`` distinct scores per group can qualify. Spark applies that limit within each
    partition before the shuffle, so no task processes a whole group, however many rows tie.
    """
    scored = checkpoint(df.withColumn("_score", score))
    window = Window.partitionBy(*keys).orderBy("_score")
    ranks = (
        scored.groupBy(*keys, "_score")
        .agg(count("*").alias("_rows"))
        .withColumn("_place", row_number().over(window))
        .filter(col("_place") <= places)
        .withColumn(rank_col, _preceding_sum(col("_rows"), keys, ["_score"]) + 1)
        .filter(col(rank_col) <= places)
    )
    return _join_ranks(scored, ranks, keys, rank_col).drop("_score")


def _join_ranks(
    df: DataFrame, ranks: DataFrame, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Join ``ranks`` on ``keys`` and ``_score``. Its ``_rows`` column counts the matching rows."""
    join_key = group_key([*keys, "_score"]).alias("_tie")
    ranked = join_lookup(
        df.select("*", join_key),
        ranks.select(join_key, "_rows", rank_col),
        ["_tie"],
        "_rows",
    )
    return ranked.select(*df.columns, rank_col)


def _preceding_sum(weight: Column, keys: Sequence[str], order_by: SortOrder) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
