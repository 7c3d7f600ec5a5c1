"""The columns of a rating and the rules for their values."""

from pyspark.sql import DataFrame

from fuelstats.errors import InputError

# The columns that every ratings table must have, in their standard order, with their clean types.
RATING_TYPES = {
    "manufacturer": "string",
    "model": "string",
    "displ": "double",
    "year": "int",
    "cyl": "int",
    "trans": "string",
    "drv": "string",
    "cty": "double",
    "hwy": "double",
    "fl": "string",
    "class": "string",
}
RATING_COLUMNS = tuple(RATING_TYPES)

# Inclusive limits of the numeric columns: litres, model year, cylinders, city and highway MPG.
VALID_RANGES = {
    "displ": (0.5, 10),
    "year": (1980, 2030),
    "cyl": (2, 16),
    "cty": (5, 100),
    "hwy": (5, 100),
}

NUMBER_COLUMNS = tuple(VALID_RANGES)
TEXT_COLUMNS = tuple(name for name in RATING_COLUMNS if name not in VALID_RANGES)

# Validation admits these years only, which bounds everything that has one row per year.
MODEL_YEARS = range(VALID_RANGES["year"][0], VALID_RANGES["year"][1] + 1)

FUEL_INTENSITY = "fuel_intensity_gal_per_100mi"
CLEAN_TYPES = {
    **RATING_TYPES,
    "combined_mpg": "double",
    FUEL_INTENSITY: "double",
    "efficiency_band": "string",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

MODEL = ("manufacturer", "model")
MODEL_YEAR = (*MODEL, "year")

RAW_SCHEMA = ", ".join(f"{name} string" for name in RATING_COLUMNS)
CLEAN_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEAN_TYPES.items())


def require_columns(
    table: DataFrame, required: tuple[str, ...] = RATING_COLUMNS
) -> None:
    """Fail, naming every required column that is absent. Case matters; no job is started."""
    absent = sorted(name for name in required if name not in table.columns)
    if absent:
        raise InputError(f"The input is missing required columns: {', '.join(absent)}")
