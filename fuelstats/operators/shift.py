"""The one-sample Hodges-Lehmann estimator (1963), computed without materialising the pairs.

The estimate is the median of the n(n+1)/2 pairwise means (Walsh averages). One sorted pass counts
the means at or below a threshold, so the search converges in a few passes of many thresholds each.
"""

from bisect import bisect_left
from collections.abc import Collection
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit

from fuelstats.operators.joins import union_by_name
from fuelstats.operators.tally import WEIGHT, count_by
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

# The initial search range is two blocks of cells, which this many thresholds resolve in two passes.
_CELLS_PER_BLOCK = 512
_THRESHOLDS_PER_PASS = 33


def hodges_lehmann(
    rows: DataFrame, column: str, resolution: float
) -> tuple[int, float | None]:
    """Return the value count and the estimate, accurate to ``resolution / 2`` (None if empty).

    Values are binned on a grid with step ``resolution``. After that pass, the cost depends on the
    number of grid cells that the values span, not on the row count.
    """
    histogram = _GridHistogram(rows, F.round(col(column) / resolution).cast("bigint"))
    n = sum(histogram.weights)
    if n == 0:
        return 0, None
    num_pairs = n * (n + 1) // 2
    brackets = {
        rank: histogram.bracket(rank)
        for rank in {(num_pairs + 1) // 2, num_pairs // 2 + 1}
    }

    while thresholds := {
        t for bracket in brackets.values() for t in _candidate_thresholds(bracket)
    }:
        counts = histogram.sums_up_to(thresholds)
        for rank, bracket in brackets.items():
            low = max([bracket[0], *(t + 1 for t in thresholds if counts[t] < rank)])
            high = min([bracket[-1], *(t for t in thresholds if counts[t] >= rank)])
            brackets[rank] = range(low, high + 1)

    median_sum = sum(bracket[0] for bracket in brackets.values()) / len(brackets)
    return n, median_sum / 2 * resolution


def _candidate_thresholds(bracket: range) -> range:
    return bracket[: -1 : len(bracket) // _THRESHOLDS_PER_PASS + 1]


def _block_index(cell: Column) -> Column:
    return floor(cell / _CELLS_PER_BLOCK)


class _GridHistogram:
    """A histogram over integer grid cells, with totals per block of cells."""

    def __init__(self, rows: DataFrame, cell: Column):
        cell_counts = count_by(rows.filter(cell.isNotNull()), [cell.alias("cell")])
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        self.cells = checkpoint(cell_counts.repartition(num_partitions, "cell"))
        block_counts = dict(count_by(self.cells, [_block_index(col("cell"))]).collect())
        self.blocks = range(
            min(block_counts, default=0), max(block_counts, default=0) + 1
        )
        self.weights = [block_counts.get(block, 0) for block in self.blocks]

    def bracket(self, rank: int) -> range:
        """Use the block totals to bound the pairwise sum with the given 1-based ``rank``."""
        weights = np.array(self.weights, dtype=object)
        doubled_counts = np.convolve(weights, weights)
        doubled_counts[::2] += weights
        block_sum = 2 * self.blocks.start + bisect_left(
            doubled_counts.cumsum(), 2 * rank
        )
        return range(block_sum * _CELLS_PER_BLOCK, (block_sum + 2) * _CELLS_PER_BLOCK)

    def sums_up_to(self, thresholds: Collection[int]) -> dict[int, int]:
        """Count the pairwise sums, including self-pairs, at or below each threshold.

        Each cell emits a query for the cumulative count at ``threshold - cell``. Queries and counts
        are sorted together within each block, offset by the total of the preceding blocks.
        """
        cell = col("cell")
        threshold = col("threshold")
        last_cell = lit(self.blocks.stop * _CELLS_PER_BLOCK - 1)
        queries = self.cells.withColumn(
            "threshold", explode(lit(sorted(thresholds)))
        ).select(
            threshold,
            least(threshold - cell, last_cell).alias("cell"),
            col(WEIGHT).cast("decimal(19, 0)").alias("askers"),
            (2 * cell <= threshold).cast("int").alias("with_itself"),
        )
        block_starts = (block * _CELLS_PER_BLOCK for block in self.blocks)
        block_offsets = literal_table(
            self.cells.sparkSession,
            list(
                zip(block_starts, accumulate(self.weights[:-1], initial=0), strict=True)
            ),
            f"cell bigint, {WEIGHT} bigint",
        )
        cumulative_count = F.sum(WEIGHT).over(
            Window.partitionBy(_block_index(cell)).orderBy(cell)
        )
        # Other pairs are counted once in each order, so count self-pairs twice too before halving.
        doubled_counts = dict(
            union_by_name([self.cells, block_offsets, queries])
            .withColumn("partners", cumulative_count)
            .filter(threshold.isNotNull())
            .groupBy(threshold)
            .agg(F.sum(col("askers") * (col("partners") + col("with_itself"))))
            .collect()
        )
        return {t: int(doubled_counts[t] or 0) // 2 for t in thresholds}
