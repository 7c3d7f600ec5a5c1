"""Queries that write tables, SQL results, chart data and metrics, then read the results back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fuelstats.analysis import coverage
from fuelstats.analysis.pairing import Years
from fuelstats.operators.joins import union_by_name
from fuelstats.plans import charts, full_analysis, metrics
from fuelstats.plans.full_analysis import Outputs
from fuelstats.plans.sql_report import (
    VEHICLES_TABLE,
    Statement,
    as_json_rows,
    as_measures,
    standard_statements,
)
from fuelstats.plans.standings import MedianBenchmarks
from fuelstats.queries import inputs
from fuelstats.schema import MODEL_YEAR
from fuelstats.sources import filesystem
from fuelstats.sources.tables import publish_table
from fuelstats.workspace import new_folder, staged

HISTORY_TABLE = "vehicle_history"

# Default statements for the custom SQL report.
EXAMPLE_STATEMENTS = (
    Statement(
        "SELECT fl, year, count(*) AS ratings, round(avg(combined_mpg), 2) AS avg_combined_mpg "
        "FROM vehicles GROUP BY ALL ORDER BY ALL",
        title="Fuel economy by fuel code",
    ),
    Statement(
        "SELECT manufacturer, count(*) AS ratings, count_if(efficiency_band = 'High') AS high "
        "FROM vehicles GROUP BY ALL"
    ),
)


def publish_vehicles_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``vehicles`` table and return its counts by year, class and manufacturer."""
    path = _resolve_outputs(spark, output_dir).table
    published_df = publish_table(
        inputs.read_vehicles(spark, data_dir), path, VEHICLES_TABLE
    )
    return coverage.stored_groups(published_df)


def vehicle_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2008,
    vehicle_class: str = "roadster",
    manufacturer: str = "belthorix",
) -> DataFrame:
    """Publish the cleaned history, then run separate lookups by year, class and manufacturer."""
    path = filesystem.join(_resolve_outputs(spark, output_dir).folder, HISTORY_TABLE)
    history_df = publish_table(
        inputs.read_history_vehicles(spark, data_dir), path, HISTORY_TABLE
    )
    lookups = {"year": year, "class": vehicle_class, "manufacturer": manufacturer}
    return union_by_name(
        history_df.filter(col(column) == value).select(
            lit(column).alias("lookup"),
            "config_id",
            *MODEL_YEAR,
            "class",
            "combined_mpg"
        )
        for column, value in lookups.items()
    )


def sql_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the four standard SQL analyses on the published table; return one row per measure."""
    vehicles = inputs.read_vehicles(spark, data_dir)
    outputs = _resolve_outputs(spark, output_dir)
    return as_measures(
        full_analysis.publish_with_report(vehicles, standard_statements(), outputs)
    )


def custom_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statements: Sequence[Statement] = EXAMPLE_STATEMENTS,
) -> DataFrame:
    """Run custom SQL statements on the published table; return each saved row as JSON."""
    vehicles = inputs.read_vehicles(spark, data_dir)
    outputs = _resolve_outputs(spark, output_dir)
    return as_json_rows(
        full_analysis.publish_with_report(vehicles, statements, outputs)
    )


def chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the datasets for the five standard charts; return one row per bar."""
    folder = _resolve_outputs(spark, output_dir).charts
    with staged(inputs.read_vehicles(spark, data_dir)) as vehicles:
        return charts.as_bars(
            charts.write_charts(vehicles, MedianBenchmarks.of(vehicles), folder)
        )


def displacement_highway_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each configuration's engine displacement and highway MPG, partitioned by year."""
    path = filesystem.join(_resolve_outputs(spark, output_dir).charts, charts.SCATTER)
    return charts.write_points(inputs.read_vehicles(spark, data_dir), path)


def summary_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metrics document as JSON, then read it back as one row per metric."""
    raw_df = inputs.read_raw_ratings(spark, data_dir)
    outputs = _resolve_outputs(spark, output_dir)
    return metrics.flatten_deterministic_metrics(
        full_analysis.summarize_ratings(raw_df, outputs)
    )


def paired_analysis_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = inputs.STUDY_YEARS,
) -> DataFrame:
    """Write the cleaned CSV and the metrics, then summarize the paired models from those outputs.

    The class medians and the saved paired record are written to the ``review`` directory. The
    summary is returned even if no metrics document can be built from the ratings.
    """
    raw_df = inputs.read_raw_ratings(spark, data_dir)
    outputs = _resolve_outputs(spark, output_dir)
    return full_analysis.store_and_review(raw_df, outputs, years).description


def _resolve_outputs(spark: SparkSession, output_dir: str | None) -> Outputs:
    return Outputs(output_dir or new_folder(spark, "analysis"))
