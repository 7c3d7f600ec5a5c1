"""Correlations and linear fits over a frequency table of points, for a small number of series.

A series is identified by a low-cardinality integer column with a known range, such as model year.
One row per series is broadcast or collected; a series' points are never gathered in one place.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, signum, sqrt, try_divide, when

from fuelstats.operators.groups import GroupedRows, collect_series
from fuelstats.operators.joins import join_lookup
from fuelstats.operators.ordering import TieMethod, with_rank
from fuelstats.operators.tally import WEIGHT, count_rows, mean, count_by
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

_CANDIDATES_PER_PASS = 96
_MAX_PASSES = 100
_EXACT_FIT_TOLERANCE = 1e-10


def compute_correlations(df: DataFrame, series_col: str, x: str, y: str) -> DataFrame:
    """Compute Pearson's r, Spearman's rho and the least-squares fit of ``y`` on ``x`` per series.

    All statistics are null if ``x`` is constant. If only ``y`` is constant, the slope is zero.
    """
    points = GroupedRows.of(count_by(df, [series_col, x, y]), [series_col])
    ranked = with_rank(points, "x_rank", col(x), TieMethod.AVERAGE, WEIGHT)
    ranked = with_rank(
        points.with_rows(ranked), "y_rank", col(y), TieMethod.AVERAGE, WEIGHT
    )
    centred = _centre_by_series(ranked, points.rows, series_col, x, y)

    mean_rank = (col("observations") + 1) / 2
    dx, dy = col("dx"), col("dy")
    correlation_inputs = {
        "pearson_r": (dx, dy),
        "spearman_rho": (col("x_rank") - mean_rank, col("y_rank") - mean_rank),
    }
    slope = try_divide(mean(dx * dy), mean(dx * dx))
    return centred.groupBy(series_col, "observations").agg(
        *(
            try_divide(mean(a * b), sqrt(mean(a * a) * mean(b * b))).alias(name)
            for name, (a, b) in correlation_inputs.items()
        ),
        slope.alias("slope"),
        (first("y_mean") - slope * first("x_mean")).alias("intercept"),
    )


def median_lines(
    df: DataFrame, series_col: str, x: str, y: str, tolerance: float = 1e-4
) -> DataFrame:
    """Fit a least absolute deviations line of ``y`` on ``x`` for each series where ``x`` varies.

    Uses Kelley's cutting-plane method (1960). The mean absolute error is convex in the line's level
    (centred intercept) and slope, so its value and gradient at a candidate exclude a half-plane of
    solutions. Each pass scores many candidates in one aggregation. The search stops once no
    remaining line can beat the best by more than the relative ``tolerance``, which guarantees that
    the result is optimal within that tolerance.
    """
    points = checkpoint(count_by(df, [series_col, x, y]))
    centred = checkpoint(_centre_by_series(points, points, series_col, x, y))
    searches = {
        row[series_col]: _CuttingPlaneSearch(row)
        for row in _initial_estimates(centred, series_col)
    }
    for _ in range(_MAX_PASSES):
        candidates = {
            key: search.trials()
            for key, search in searches.items()
            if not search.finished
        }
        if not candidates:
            return literal_table(
                df.sparkSession,
                [(key, *search.result()) for key, search in sorted(searches.items())],
                f"{series_col} int, observations bigint, intercept double, slope double, "
                "mean_absolute_error double",
            )
        scores = _score_candidates(centred, series_col, candidates)
        for key in candidates:
            searches[key].narrow(
                [score for score in scores if score[series_col] == key], tolerance
            )
    raise ArithmeticError(f"The median lines did not settle in {_MAX_PASSES} passes")


def _centre_by_series(
    df: DataFrame, points: DataFrame, series_col: str, x: str, y: str
) -> DataFrame:
    """Add the per-series means of ``points`` and the deviations ``dx`` and ``dy``."""

    def stable_mean(column: str) -> Column:
        # Use a constant column's value directly to avoid floating-point error in the sum.
        return when(F.min(column) == F.max(column), F.min(column)).otherwise(
            mean(column)
        )

    means = points.groupBy(series_col).agg(
        count_rows().alias("observations"),
        stable_mean(x).alias("x_mean"),
        stable_mean(y).alias("y_mean"),
    )
    return join_lookup(df, means, [series_col], weight="observations").withColumns(
        {"dx": col(x) - col("x_mean"), "dy": col(y) - col("y_mean")}
    )


def _initial_estimates(centred: DataFrame, series_col: str) -> list[Row]:
    dx, dy = col("dx"), col("dy")
    moments = centred.groupBy(series_col, "observations", "x_mean", "y_mean").agg(
        mean(dx * dx).alias("x_variance"),
        mean(dx * dy).alias("covariance"),
        mean(dy * dy).alias("y_variance"),
        F.max(F.abs(dx)).alias("x_reach"),
    )
    return collect_series(moments.filter(col("x_variance") > 0))


def _score_candidates(
    centred: DataFrame, series_col: str, candidates: Mapping[int, np.ndarray]
) -> list[Row]:
    """Compute the mean absolute error and its gradient for each candidate line."""
    candidates_df = literal_table(
        centred.sparkSession,
        [
            (key, *line)
            for key, series_lines in candidates.items()
            for line in series_lines.tolist()
        ],
        f"{series_col} int, level double, slope double",
    )
    signed_error = col("level") + col("slope") * col("dx") - col("dy")
    scores = (
        centred.join(broadcast(candidates_df), series_col)
        .groupBy(series_col, "level", "slope")
        .agg(
            mean(F.abs(signed_error)).alias("error"),
            mean(signum(signed_error)).alias("by_level"),
            mean(signum(signed_error) * col("dx")).alias("by_slope"),
        )
    )
    return sorted(scores.collect())


class _CuttingPlaneSearch:
    """Tracks one series' feasible region, a convex polygon in (level, slope) space."""

    def __init__(self, start: Row):
        self.start = start
        self.scores: list[Row] = []
        self.random = np.random.default_rng(0)
        # The least-squares line and the optimal line both have a mean absolute error of at most
        # y's standard deviation, which bounds the difference between their levels and slopes.
        max_distance = 2 * np.sqrt(start["y_variance"])
        half_widths = np.array(
            [max_distance, max_distance * start["x_reach"] / start["x_variance"]]
        )
        least_squares = np.array([0.0, start["covariance"] / start["x_variance"]])
        self.corners = least_squares + half_widths * np.array(
            [(-1, -1), (1, -1), (1, 1), (-1, 1)]
        )

    @property
    def finished(self) -> bool:
        return len(self.corners) == 0

    @property
    def best(self) -> Row:
        return min(self.scores, key=lambda score: score["error"])

    def trials(self) -> np.ndarray:
        """Return candidate lines: the feasible region's centre and random points inside it."""
        vertex_weights = self.random.dirichlet(
            np.full(len(self.corners), 0.7), _CANDIDATES_PER_PASS
        )
        return np.vstack([self.corners.mean(axis=0), vertex_weights @ self.corners])

    def narrow(self, scores: list[Row], tolerance: float) -> None:
        """Apply all cuts so far, keeping only lines that could beat the best by ``tolerance``."""
        self.scores += scores
        target_error = self.best["error"] * (1 - tolerance) - _EXACT_FIT_TOLERANCE
        if target_error < 0:
            self.corners = self.corners[:0]
        for score in self.scores:
            offsets = self.corners - (score["level"], score["slope"])
            lower_bounds = score["error"] + offsets @ (
                score["by_level"],
                score["by_slope"],
            )
            self.corners = _clip_polygon(self.corners, lower_bounds - target_error)

    def result(self) -> tuple[int, float, float, float]:
        """Return the observation count, intercept, slope and error of the best line."""
        best, moments = self.best, self.start
        intercept = (
            moments["y_mean"] + best["level"] - best["slope"] * moments["x_mean"]
        )
        return moments["observations"], intercept, best["slope"], best["error"]


def _clip_polygon(vertices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to where a linear function, given by its vertex ``values``, is <= 0."""
    clipped = []
    for index in range(len(vertices)):
        previous = values[index - 1]
        current = values[index]
        if (previous <= 0) != (current <= 0):
            fraction = previous / (previous - current)
            clipped.append(
                vertices[index - 1] + fraction * (vertices[index] - vertices[index - 1])
            )
        if current <= 0:
            clipped.append(vertices[index])
    return np.array(clipped).reshape(-1, 2)
