"""Queries that clean ratings, ingest uploads and report data quality for both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fuelstats.analysis import coverage, spellings
from fuelstats.analysis.pairing import Years
from fuelstats.operators import cleaning, quality
from fuelstats.operators.joins import union_by_name
from fuelstats.plans import ingest, upload_analysis
from fuelstats.plans.full_analysis import Outputs
from fuelstats.queries import inputs
from fuelstats.session import run_concurrently
from fuelstats.sources import csv, filesystem, uploads
from fuelstats.sources.tables import write_dataset
from fuelstats.workspace import new_folder


def clean_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and normalise the raw ratings, add fuel economy columns, and write them as CSV."""
    vehicles_df = inputs.read_vehicles(spark, data_dir)
    csv.write_csv(
        vehicles_df, Outputs(output_dir or new_folder(spark, "analysis")).clean_csv
    )
    return vehicles_df


def clean_typed_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the typed history, keeping its extra columns, and write its data quality metrics."""
    quality_df = history_quality(spark, data_dir)
    target_dir = output_dir or new_folder(spark, "history")
    write_dataset(quality_df, filesystem.join(target_dir, "data_quality"))
    vehicles_df = inputs.read_history_vehicles(spark, data_dir)
    return vehicles_df.select("config_id", *vehicles_df.drop("config_id").columns)


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail validation, with their raw values and rejection reasons."""
    rejected_df = cleaning.get_rejected_rows(inputs.read_raw_ratings(spark, data_dir))
    target_dir = output_dir or new_folder(spark, "analysis")
    return write_dataset(rejected_df, filesystem.join(target_dir, "quarantine"))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, clean, duplicate and invalid rows and missing values in the raw ratings."""
    return quality.data_quality(inputs.read_raw_ratings(spark, data_dir))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typed history's five data quality metrics, including extra columns and NaNs."""
    return quality.data_quality(inputs.read_history(spark, data_dir), null_tokens=False)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality issues in the raw ratings by column."""
    return quality.profile_columns(inputs.read_raw_ratings(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw ratings with their occurrence counts."""
    return quality.duplicate_groups(inputs.read_raw_ratings(spark, data_dir))


def duplicate_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how deduplication would change each year's row count and fuel economy."""
    return coverage.duplicate_removal_impact(inputs.read_vehicles(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count configurations and model names per year, to see whether the years are balanced."""
    return coverage.year_coverage(inputs.read_vehicles(spark, data_dir))


def analysis_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw ratings and the history each meet the full analysis requirements."""
    raw_checks_df, history_checks_df = run_concurrently(
        spark,
        lambda: coverage.preflight(inputs.read_vehicles(spark, data_dir)),
        lambda: coverage.preflight(inputs.read_history_vehicles(spark, data_dir)),
    )
    return union_by_name(
        checks_df.select(lit(source).alias("source"), "*")
        for source, checks_df in {
            "ratings_raw": raw_checks_df,
            "rating_history": history_checks_df,
        }.items()
    )


def clean_data_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean CSV, then read it back and profile it."""
    outputs = Outputs(output_dir or new_folder(spark, "analysis"))
    clean_vehicles(spark, data_dir, outputs.folder)
    return coverage.clean_profile(csv.read_clean_csv(spark, outputs.clean_csv))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded file is well-formed and has the required columns."""
    return ingest.summarize_file_checks(inputs.files(spark, data_dir))


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per well-formed upload, to trace bad data to its source."""
    return ingest.compute_file_quality(
        uploads.from_table(inputs.files(spark, data_dir), "file_id")
    )


def csv_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploads into one clean table and record rejected files with their reasons."""
    parsed_uploads = uploads.from_table(
        inputs.files(spark, data_dir), "file_id", "file_name"
    )
    ratings_df, _ = ingest.ingest_files(
        parsed_uploads, output_dir or new_folder(spark, "ingest")
    )
    return ratings_df


def csv_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unclosed quote and overlong record in the uploads by record and line number."""
    return uploads.find_faults(inputs.files(spark, data_dir))


def analysis_per_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse each upload separately and write its metrics or rejection reason."""
    parsed_uploads = uploads.from_table(
        inputs.files(spark, data_dir), "file_id", "file_name"
    )
    return upload_analysis.analyse_uploads(
        parsed_uploads, output_dir or new_folder(spark, "uploads")
    )


def model_spelling_audit(
    spark: SparkSession, data_dir: str, years: Years = inputs.STUDY_YEARS
) -> DataFrame:
    """List models with spelling variants, which inflate model counts and can prevent pairing."""
    return spellings.audit_spellings(inputs.read_vehicles(spark, data_dir), years)
