"""Rounding that tolerates floating-point error, and the normal tail probability."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bround, exp, lit, sequence, signum, when

# The low-order bits of a distributed sum depend on summation order. Differences below this
# tolerance are treated as floating-point noise so they don't affect rounding, ties or comparisons.
NOISE_PLACES = 9
NOISE = 10.0**-NOISE_PLACES

# erfc uses a power series below the split point and a continued fraction above it. With this
# many terms both are accurate to about 13 digits.
_ERFC_SPLIT = 1.5
_ERFC_TERMS = 100


def round_off_noise(value: Column | str) -> Column:
    """Round a ranking score so that values differing only by floating-point noise tie."""
    return F.round(value, NOISE_PLACES)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero, treating values within ``NOISE`` of a midpoint as ties."""
    return F.round(value + signum(value) * NOISE, places)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round half to even, treating values within ``NOISE`` of a midpoint as ties."""
    pre_rounded = F.round(value, places + 1)
    snapped = when(F.abs(value - pre_rounded) <= NOISE, pre_rounded).otherwise(value)
    return bround(snapped, places)


def two_sided_normal_pvalue(z_score: Column) -> Column:
    """Compute the two-sided p-value of ``z_score`` under the standard normal distribution."""
    x = F.abs(z_score) / math.sqrt(2)
    x_squared = x * x
    indices_desc = sequence(lit(_ERFC_TERMS), lit(1))
    series = aggregate(
        indices_desc, lit(1.0), lambda acc, n: 1 + acc * x_squared / (n + 0.5)
    )
    fraction = aggregate(indices_desc, x, lambda acc, n: x + n / (2 * acc))
    density = exp(-x_squared) / math.sqrt(math.pi)
    return when(x < _ERFC_SPLIT, 1 - 2 * x * density * series).otherwise(
        density / fraction
    )
