"""Percentile bootstrap of the median (Efron, 1979), without materializing the resamples.

Sampling n of n sorted values with replacement is equivalent to drawing n uniform numbers and
scaling them to positions. The resample median depends only on the middle one or two of those
numbers, and the k-th smallest of n uniforms follows Beta(k, n + 1 - k). A replicate therefore costs
two draws and two lookups instead of n, and has exactly the distribution that resampling would give.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    explode,
    expm1,
    floor,
    least,
    lit,
    log,
    percentile,
    sequence,
    when,
    xxhash64,
)

from fuelstats.errors import InputError
from fuelstats.functions import draws
from fuelstats.operators.distribution import Distribution
from fuelstats.operators.tally import WEIGHT, count_rows, count_by

# Each group's replicates are generated in batches of this size, distributed across tasks.
_RUN_LENGTH = 500

_MIDDLE_POSITION_COLUMNS = ("_lower_position", "_upper_position")


@dataclass(frozen=True)
class Bootstrap:
    """A reproducible bootstrap: the draws depend on the seed and group, not on partitioning."""

    resamples: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.resamples < 1:
            raise InputError(
                f"A bootstrap needs at least one resample, not {self.resamples}"
            )

    def medians(self, dist: Distribution) -> DataFrame:
        """Return the ``resample_median`` for each group and zero-based ``replicate``."""
        return _with_median(dist, self._middle_positions(dist)).drop(
            *_MIDDLE_POSITION_COLUMNS
        )

    def interval(self, dist: Distribution) -> DataFrame:
        """Return the 95% confidence interval (``ci_low``, ``ci_high``) of each group's median.

        Replicates with the same positions are counted map-side, so a small group shuffles only a
        few rows regardless of the number of resamples.
        """
        counts = count_by(
            self._middle_positions(dist), [*dist.keys, *_MIDDLE_POSITION_COLUMNS]
        )
        ci_bounds = percentile("resample_median", [0.025, 0.975], col(WEIGHT))
        return (
            _with_median(dist, counts)
            .groupBy(*dist.keys)
            .agg(ci_bounds[0].alias("ci_low"), ci_bounds[1].alias("ci_high"))
        )

    def _middle_positions(self, dist: Distribution) -> DataFrame:
        """Sample the positions of each replicate's two middle values in the sorted group."""
        keys = dist.keys
        n = col("_n")
        start = col("_start")
        lower = col("_lower")
        last_index = lit(self.resamples - 1)
        replicates = (
            dist.counts.groupBy(*keys)
            .agg(count_rows().alias("_n"))
            .filter(n > 0)
            .withColumn(
                "_start", explode(sequence(lit(0), last_index, lit(_RUN_LENGTH)))
            )
            .repartition(
                dist.counts.sparkSession.sparkContext.defaultParallelism, *keys, start
            )
            .withColumn(
                "replicate",
                explode(sequence(start, least(start + _RUN_LENGTH - 1, last_index))),
            )
            .withColumn(
                "_key", xxhash64(lit(self.seed).cast("bigint"), *keys, "replicate")
            )
        )
        rng_key, k = col("_key"), ceil(n / 2)
        # Order statistic k + 1 is the minimum of the n - k draws that are uniform on (lower, 1).
        step = -expm1(log(draws.uniform(rng_key)) / (n - k))
        upper = when(n % 2 == 0, lower + (1 - lower) * step).otherwise(lower)
        positions = (
            least(floor(draw * n), n - 1).alias(name)
            for name, draw in zip(_MIDDLE_POSITION_COLUMNS, (lower, upper), strict=True)
        )
        sampled_df = draws.with_beta(replicates, "_lower", rng_key, k, n + 1 - k)
        return sampled_df.select(*keys, "replicate", *positions)


def _with_median(dist: Distribution, df: DataFrame) -> DataFrame:
    """Add ``resample_median``, the mean of the values at each row's two middle positions.

    The rows of ``df`` must be distinct.
    """
    (column,) = dist.columns
    values_df = dist.values_at(
        df.withColumn("position", explode(array(*_MIDDLE_POSITION_COLUMNS)))
    )
    return values_df.groupBy(*df.columns).agg(avg(column).alias("resample_median"))


DEFAULT_BOOTSTRAP = Bootstrap()
