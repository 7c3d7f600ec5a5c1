"""Data quality metrics for raw ratings. Duplicates are reported but never removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from fuelstats.functions import cells
from fuelstats.operators import cleaning
from fuelstats.operators.parcels import sharded_count_by
from fuelstats.operators.partitioning import repartition_for_grouping
from fuelstats.operators.tally import WEIGHT, count_rows, count_where, count_by, total
from fuelstats.schema import RATING_COLUMNS, TEXT_COLUMNS, VALID_RANGES, require_columns
from fuelstats.sources.literal import literal_table

NULL_CELLS = "_null_cells"


def normalize_with_null_counts(
    ratings: DataFrame, null_tokens: bool = True, counted: Sequence[str] | None = None
) -> DataFrame:
    """Normalise ratings and add each row's count of missing raw values as ``NULL_CELLS``.

    Nulls are counted first because normalisation also turns unparsable numbers into nulls.
    ``counted`` lists the columns to check and defaults to all of them.
    """
    cleaning.check_columns(ratings, NULL_CELLS)
    fields = [ratings.schema[name] for name in counted or ratings.columns]
    null_count = sum(
        isnull(cleaning.nullify_missing(f, null_tokens)).cast("int") for f in fields
    )
    return cleaning.normalize(ratings.withColumn(NULL_CELLS, null_count), null_tokens)


def compute_quality_metrics(normalized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five data quality metrics, overall or per group.

    Expects the output of :func:`normalize_with_null_counts`. Among rows that match on every column,
    each occurrence after the first counts as a duplicate, whether or not it is valid.
    """
    key_cols = [name for name in normalized.columns if name != NULL_CELLS]
    unused_cols = [name for name in key_cols if name not in (*by, *VALID_RANGES)]
    row_counts = sharded_count_by(
        normalized, key_cols, [NULL_CELLS], omitted=unused_cols
    )
    return row_counts.groupBy(*by).agg(
        count_rows().alias("rows_raw"),
        count_where(cleaning.is_valid()).alias("rows_clean"),
        (count_rows() - count("*")).alias("duplicate_rows_detected"),
        count_where(~cleaning.is_valid()).alias("invalid_rows_removed"),
        total(NULL_CELLS).alias("null_cells_raw"),
    )


def data_quality(ratings: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Return one row with counts of raw, clean, duplicate and invalid rows and missing values."""
    return compute_quality_metrics(normalize_with_null_counts(ratings, null_tokens))


def duplicate_groups(ratings: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Return each duplicated normalised rating with its ``copies`` count and ``is_valid`` flag."""
    normalized = cleaning.normalize(ratings, null_tokens)
    key_cols = [cells.quoted(name) for name in normalized.columns]
    return (
        repartition_for_grouping(normalized, key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn("is_valid", cleaning.is_valid())
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the data quality issues and distinct values in each raw rating column.

    Values are aggregated first, so the checks run once per distinct string.
    """
    require_columns(raw_df)
    row_values = array(*(col(name).cast("string") for name in RATING_COLUMNS))
    value_counts = count_by(
        raw_df.select(posexplode(row_values).alias("index", "cell")), ["index", "cell"]
    )
    column_placeholders = literal_table(
        raw_df.sparkSession,
        [(index, None, 0) for index in range(len(RATING_COLUMNS))],
        f"index int, cell string, {WEIGHT} bigint",
    )
    name, raw_value, text, number = map(col, ("column_name", "given", "text", "number"))
    parsed = (
        value_counts.unionByName(column_placeholders)
        .withColumn("column_name", lit(list(RATING_COLUMNS))[col("index")])
        .withColumn("given", cells.nullify_tokens("cell"))
        .withColumn(
            "text", when(name.isin(*TEXT_COLUMNS), cells.strip_whitespace("given"))
        )
        .withColumn("number", when(text.isNull(), cells.parse_number("given")))
    )
    in_range = coalesce(
        *(
            when(name == column, number.between(*bounds))
            for column, bounds in VALID_RANGES.items()
        )
    )
    checks = {
        "null_cells": raw_value.isNull(),
        "padded_cells": text != raw_value,
        "blank_cells": text == "",
        "unparsable_cells": raw_value.isNotNull() & text.isNull() & number.isNull(),
        "out_of_range_cells": ~in_range,
    }
    value_metrics = parsed.groupBy(name, text, number).agg(
        *(count_where(condition).alias(metric) for metric, condition in checks.items())
    )
    return value_metrics.groupBy(name).agg(
        *(F.sum(metric).alias(metric) for metric in checks),
        count_if(text.isNotNull() | number.isNotNull()).alias("distinct_values"),
    )
