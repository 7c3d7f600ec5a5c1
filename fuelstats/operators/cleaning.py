"""Clean and validate raw ratings. Every step works row by row, without a shuffle.

Set ``null_tokens`` according to the source. In raw text input, tokens such as ``NA`` represent
missing values. In a typed table they are ordinary strings, and only null and NaN are missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from fuelstats.errors import InputError
from fuelstats.functions import cells, economy
from fuelstats.operators.tally import WEIGHT
from fuelstats.schema import (
    CLEAN_COLUMNS,
    FUEL_INTENSITY,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    VALID_RANGES,
    require_columns,
)

# Prefix of the temporary columns that hold parsed numbers alongside the raw values.
_NUMBER_PREFIX = "_number_"


def check_columns(ratings: DataFrame, *temp_columns: str) -> None:
    """Raise if a required column is missing or an extra column has a reserved name.

    Spark resolves names case-insensitively, so such a column would be ambiguous with an output
    column or one of ``temp_columns``.
    """
    require_columns(ratings)
    reserved = (
        *CLEAN_COLUMNS,
        WEIGHT,
        *(_NUMBER_PREFIX + name for name in NUMBER_COLUMNS),
        *temp_columns,
    )
    for name in ratings.columns:
        if name not in CLEAN_COLUMNS and name.lower() in reserved:
            raise InputError(f"The extra column {name} has a reserved name; rename it")


def clean(ratings: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Normalize the ratings, drop invalid rows and add the derived metrics.

    Duplicate ratings are kept, since they are separate tests. Extra columns follow the standard
    ones. Derived columns already in the input are recomputed, and any other name collision raises
    ``InputError``.
    """
    check_columns(ratings)
    # Filter already numeric columns before casting to allow predicate pushdown to the scan.
    numeric_columns = [
        name for name in NUMBER_COLUMNS if _is_number(ratings.schema[name])
    ]
    if numeric_columns:
        ratings = ratings.filter(_within_ranges(numeric_columns))
    return filter_valid(normalize(ratings, null_tokens))


def normalize(ratings: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Convert missing values to null, trim text columns and parse numbers as doubles."""
    check_columns(ratings)

    def normalize_field(field: StructField) -> Column:
        if field.name in NUMBER_COLUMNS:
            return col(_NUMBER_PREFIX + field.name)
        if field.name in TEXT_COLUMNS:
            return cells.strip_whitespace(field.name, null_tokens)
        return nullify_missing(field, null_tokens)

    return _with_numeric_columns(ratings).select(
        *(normalize_field(f).alias(f.name) for f in ratings.schema)
    )


def filter_valid(normalized_df: DataFrame) -> DataFrame:
    """Drop invalid rows, then truncate year and cylinders and derive the fuel economy metrics."""
    extra_columns = [
        name for name in normalized_df.columns if name.lower() not in CLEAN_COLUMNS
    ]
    derived = {
        "year": col("year").cast("int"),
        "cyl": col("cyl").cast("int"),
        "combined_mpg": economy.combined_mpg(),
        FUEL_INTENSITY: economy.fuel_intensity(),
    }
    return (
        normalized_df.filter(_within_ranges())
        .withColumns(derived)
        .withColumn("efficiency_band", economy.efficiency_band(col("combined_mpg")))
        .select(*CLEAN_COLUMNS, *map(cells.quoted, extra_columns))
    )


def is_valid() -> Column:
    """Check that all five numbers in a normalized row are present and in range; never null."""
    return coalesce(_within_ranges(), lit(False))


def get_rejected_rows(ratings: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Return the rows that :func:`clean` drops, unchanged, with an added ``reasons`` column.

    An example value is ``displ:missing,cty:unparsable,hwy:out_of_range``.
    """
    check_columns(ratings)
    errors = [
        _validation_error(ratings.schema[name], null_tokens) for name in NUMBER_COLUMNS
    ]
    return (
        _with_numeric_columns(ratings)
        .filter(~coalesce(_within_ranges(prefix=_NUMBER_PREFIX), lit(False)))
        .select(
            *map(cells.quoted, ratings.columns),
            concat_ws(",", *errors).alias("reasons"),
        )
    )


def nullify_missing(field: StructField, null_tokens: bool) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    if null_tokens and _is_text(field):
        return cells.nullify_tokens(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return cells.nan_to_null(field.name)
    return col(cells.quoted(field.name))


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _is_number(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _with_numeric_columns(ratings: DataFrame) -> DataFrame:
    """Add the five numeric columns as doubles, prefixed with ``_NUMBER_PREFIX``."""
    parsed, converted = [], []
    for name in NUMBER_COLUMNS:
        field = ratings.schema[name]
        if _is_text(field):
            parsed.append(cells.parse_number(name).alias(_NUMBER_PREFIX + name))
        else:
            converted.append(
                nullify_missing(field, False)
                .cast("double")
                .alias(_NUMBER_PREFIX + name)
            )
    # A generator blocks predicate pushdown, so each value is parsed once. With a plain projection,
    # Spark would inline the parsing expression into every comparison of the range check.
    generator_columns = [inline(array(struct(*parsed)))] if parsed else []
    return ratings.select("*", *converted, *generator_columns)


def _within_ranges(columns: Sequence[str] = NUMBER_COLUMNS, prefix: str = "") -> Column:
    checks = (
        "{} BETWEEN {}D AND {}D".format(prefix + c, *VALID_RANGES[c]) for c in columns
    )
    return expr(" AND ".join(checks))


def _validation_error(field: StructField, null_tokens: bool) -> Column:
    name = field.name
    return (
        when(_within_ranges([name], _NUMBER_PREFIX), None)
        .when(nullify_missing(field, null_tokens).isNull(), f"{name}:missing")
        .when(isnull(_NUMBER_PREFIX + name), f"{name}:unparsable")
        .otherwise(f"{name}:out_of_range")
    )
