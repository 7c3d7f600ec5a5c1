"""Fuel-economy metrics derived from city and highway MPG."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# The standard driving mix: 55% of the distance in the city, the rest on the highway.
CITY_PERCENT = 55

# Inclusive upper bound on combined MPG for each efficiency band.
EFFICIENCY_BANDS = {"Low": 18.0, "Moderate": 23.0, "Efficient": 28.0, "High": math.inf}


def gallons_per_mile(city_percent: int = CITY_PERCENT) -> Column:
    """Compute gallons per mile of mixed driving from the ``cty`` and ``hwy`` columns.

    Consumption is additive over distance and MPG is not, so the weights apply to consumption.
    """
    city_share = city_percent / 100
    highway_share = (100 - city_percent) / 100
    return lit(city_share) / col("cty") + lit(highway_share) / col("hwy")


def combined_mpg(city_percent: int = CITY_PERCENT) -> Column:
    """Compute combined MPG as the weighted harmonic mean of ``cty`` and ``hwy``."""
    return 1.0 / gallons_per_mile(city_percent)


def fuel_intensity() -> Column:
    """Compute gallons per 100 miles for the standard driving mix."""
    return 100.0 * gallons_per_mile()


def efficiency_band(mpg: Column) -> Column:
    """Bucket unrounded MPG into efficiency bands. Null or negative values return null."""
    band = when(mpg < 0, None)
    for name, upper_bound in EFFICIENCY_BANDS.items():
        band = band.when(mpg <= upper_bound, name)
    return band
