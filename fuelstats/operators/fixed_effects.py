"""Least-squares period effects in a panel with any number of units and a few periods."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, call_function, col, count, expr, lit

from fuelstats.sources.literal import literal_table

# Each unit's observed periods are stored in a 64-bit bitmask.
MAX_PERIODS = 64


def period_effects(
    panel: DataFrame, unit_keys: Sequence[str], period: str, value: str, periods: range
) -> DataFrame:
    """Fit ``value = unit effect + period effect``; return ``units`` and ``effect`` per period.

    The panel must have one row per unit and period, and all its periods must be in ``periods``.
    Effects are relative to the base period: the one with the most units, or the earliest if tied.
    The effect is null for periods not connected to the base through a chain of shared units.

    Subtracting each unit's mean removes the unit effects (Frisch and Waugh, 1933). A single
    aggregation then builds the remaining normal equations, one per period.
    """
    if len(periods) > MAX_PERIODS:
        raise ValueError(
            f"At most {MAX_PERIODS} periods are supported, not {len(periods)}"
        )
    unit_window = Window.partitionBy(*unit_keys)
    period_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col(period) - periods.start
    )
    demeaned_df = panel.select(
        period,
        (col(value) - avg(value).over(unit_window)).alias("deviation"),
        (1 / count("*").over(unit_window)).alias("share"),
        bit_or(period_bit).over(unit_window).alias("present"),
    )
    overlaps_sql = ", ".join(
        f"sum(share * getbit(present, {bit}))" for bit in range(len(periods))
    )
    sums = demeaned_df.groupBy(period).agg(
        count("*").alias("units"),
        F.sum("deviation").alias("deviation"),
        expr(f"array({overlaps_sql})").alias("overlaps"),
    )
    equations = sorted(sums.collect())
    observed = [row[period] for row in equations]
    unit_counts = [row["units"] for row in equations]
    overlap = [
        [row["overlaps"][other - periods.start] for other in observed]
        for row in equations
    ]
    effects = (
        _solve_period_effects(
            unit_counts, overlap, [row["deviation"] for row in equations]
        )
        if observed
        else []
    )
    return literal_table(
        panel.sparkSession,
        list(zip(observed, unit_counts, effects, strict=True)),
        f"{period} int, units bigint, effect double",
    )


def _solve_period_effects(
    unit_counts: list[int], overlap: list[list[float]], deviations: list[float]
) -> list[float | None]:
    base_index = int(np.argmax(unit_counts))
    adjacency = np.array(overlap) > 0
    is_connected = np.linalg.matrix_power(adjacency, len(unit_counts))[base_index]
    free_indices = [
        index for index in np.flatnonzero(is_connected).tolist() if index != base_index
    ]
    matrix = (np.diag(unit_counts) - np.array(overlap))[
        np.ix_(free_indices, free_indices)
    ]
    solution = np.linalg.solve(matrix, np.array(deviations)[free_indices]).tolist()
    effects = {base_index: 0.0, **dict(zip(free_indices, solution, strict=True))}
    return [effects.get(index) for index in range(len(unit_counts))]
