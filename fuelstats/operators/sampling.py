"""Exact-size uniform sampling that is independent of partitioning."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fuelstats.operators.distribution import Distribution
from fuelstats.operators.groups import collect_series
from fuelstats.operators.tally import count_by
from fuelstats.sources.literal import literal_table


def sample_per_series(
    df: DataFrame, series_col: str, columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per series without replacement, or all rows if a series has fewer.

    Assumes a small number of series. Positions in each sorted series are sampled and then looked
    up. Duplicate rows have different positions, so they are sampled independently without needing
    a unique row ID.
    """
    distribution = Distribution.of(df, [series_col], columns)
    positions = [
        (key, position)
        for key, count in collect_series(count_by(distribution.counts, [series_col]))
        for position in random.Random(f"{seed}:{key}").sample(
            range(count), min(size, count)
        )
    ]
    positions_df = literal_table(
        df.sparkSession, positions, f"{series_col} int, position bigint"
    )
    return distribution.values_at(positions_df).drop("position")
