"""Handle data skew by routing each group to a single-task or distributed code path.

Ranks and quantiles need the whole group sorted. A window or an aggregate does that fastest, but
processes the group in a single task. Operators built on this module therefore use them only for
groups within a size limit and distribute the rest. Both paths return the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from fuelstats.workspace import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.fuelstats.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# With more oversized groups than this, all groups use the distributed path.
MAX_LISTED_GROUPS = 10_000

# Group sizes are estimated by sampling. A group at the limit contributes about this many rows, so
# a group 25% over the limit is missed with probability below 1e-12. The estimate only selects the
# code path: results are always computed from all rows.
_ROWS_PER_ESTIMATE = 1_000

# A series is a group of a low-cardinality key, such as model year. One row per series is collected.
MAX_SERIES = 1_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys``, with the hashes of the groups too large for a single task."""

    rows: DataFrame
    keys: tuple[str, ...]
    oversized: tuple[int, ...]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Checkpoint ``rows`` and detect oversized groups. Without keys, all rows are one group."""
        return cls.of_stored(checkpoint(rows), keys)

    @classmethod
    def of_stored(cls, rows: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Detect oversized groups without checkpointing, for rows that are cheap to rescan."""
        limit = max_group_rows(rows.sparkSession)
        fraction = min(1.0, _ROWS_PER_ESTIMATE / limit)
        sizes = (
            rows.sample(fraction, seed=0)
            .groupBy(group_hash(keys).alias("hash"))
            .count()
        )
        oversized = sizes.filter(col("count") > limit * fraction).take(
            MAX_LISTED_GROUPS + 1
        )
        return cls(rows, tuple(keys), tuple(group["hash"] for group in oversized))

    def with_rows(self, rows: DataFrame) -> Self:
        """Reuse the keys and size estimates for derived ``rows``. No group may have grown."""
        return replace(self, rows=rows)

    def apply(self, single_task_fn: Transform, distributed_fn: Transform) -> DataFrame:
        """Apply one of two equivalent transforms to each group, depending on its size."""
        if not self.oversized:
            return single_task_fn(self.rows)
        if not self.keys or len(self.oversized) > MAX_LISTED_GROUPS:
            return distributed_fn(self.rows)
        is_oversized = group_hash(self.keys).isin(*self.oversized)
        small_groups_df = single_task_fn(self.rows.filter(~is_oversized))
        return small_groups_df.unionByName(
            distributed_fn(self.rows.filter(is_oversized))
        )


def collect_series(summary: DataFrame) -> list[Row]:
    """Collect one row per series, raising ``ValueError`` if there are more than ``MAX_SERIES``."""
    rows = summary.take(MAX_SERIES + 1)
    if len(rows) > MAX_SERIES:
        raise ValueError(
            f"Expected at most {MAX_SERIES} series of {summary.columns[0]}"
        )
    return rows


def group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a single null-safe join key, matching ``groupBy`` semantics."""
    return struct(*keys) if keys else lit(0)


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys for routing rows. Different groups may collide."""
    return xxhash64(group_key(keys))
