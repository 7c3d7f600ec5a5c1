"""Validate, profile and load uploaded CSVs. Invalid files are rejected without blocking others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, size

from fuelstats.operators import cleaning, quality
from fuelstats.operators.joins import merge_summaries
from fuelstats.schema import CLEAN_COLUMNS
from fuelstats.session import run_concurrently
from fuelstats.sources import filesystem, uploads
from fuelstats.sources.tables import write_dataset
from fuelstats.sources.uploads import ParsedUploads


def summarize_file_checks(files: DataFrame) -> DataFrame:
    """Return each upload's validation status with its missing columns or record count."""
    return uploads.inspect_uploads(files).select(
        "file_id", "status", "missing_columns", "records"
    )


def compute_file_quality(parsed: ParsedUploads) -> DataFrame:
    """Compute the five data quality metrics for each valid upload, including its extra columns."""
    valid_files = parsed.files.filter(col("status") == uploads.OK).select("file_id")
    metrics = quality.compute_quality_metrics(normalize_records(parsed), by=["file_id"])
    return merge_summaries(valid_files, metrics, keys=["file_id"]).fillna(0)


def normalize_records(parsed: ParsedUploads) -> DataFrame:
    """Apply :func:`quality.normalize_with_null_counts`, also counting nulls in extra columns."""
    extra_null_count = size(uploads.EXTRA_CELLS) - size(
        array_compact(uploads.EXTRA_CELLS)
    )
    records = quality.normalize_with_null_counts(parsed.records)
    return records.withColumn(
        quality.NULL_CELLS, col(quality.NULL_CELLS) + extra_null_count
    )


def ingest_files(parsed: ParsedUploads, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the ``ratings`` and ``rejected_files`` datasets in ``output_dir``."""
    ratings = cleaning.clean(parsed.records).select("file_id", *CLEAN_COLUMNS)
    rejected = parsed.files.filter(col("status") != uploads.OK)
    stored_ratings, stored_rejected = run_concurrently(
        ratings.sparkSession,
        lambda: write_dataset(ratings, filesystem.join(output_dir, "ratings")),
        lambda: write_dataset(rejected, filesystem.join(output_dir, "rejected_files")),
    )
    return stored_ratings, stored_rejected
