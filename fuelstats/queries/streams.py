"""Queries that run a streaming job over all available input and return its stored result.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis.pairing import Years
from fuelstats.queries import inputs
from fuelstats.streaming.benchmarks import (
    ClassBenchmark,
    ModelYearMedians,
    PairedChange,
)
from fuelstats.streaming.feed import CleanIngest, DailyQuality, DuplicateDetection
from fuelstats.streaming.files import FileIngest
from fuelstats.workspace import new_folder


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each valid message to the clean table exactly once, and quarantine invalid ones."""
    job = CleanIngest(spark, output_dir or new_folder(spark, "clean-ingest"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily data quality counts for the feed, including late and redelivered messages."""
    job = DailyQuality(spark, output_dir or new_folder(spark, "daily-quality"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_duplicate_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report messages with duplicate ratings without dropping them."""
    job = DuplicateDetection(spark, output_dir or new_folder(spark, "duplicates"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_class_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the means and efficiency rank of each vehicle class."""
    job = ClassBenchmark(spark, output_dir or new_folder(spark, "class-benchmark"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_model_year_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the exact model-year medians."""
    job = ModelYearMedians(spark, output_dir or new_folder(spark, "model-year-medians"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_paired_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = inputs.STUDY_YEARS,
) -> DataFrame:
    """Incrementally update each model's MPG change once it has ratings for both years."""
    job = PairedChange(spark, output_dir or new_folder(spark, "paired-change"), years)
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new uploads, skip duplicates, reject invalid files, and summarize the ingest log."""
    job = FileIngest(spark, output_dir or new_folder(spark, "file-ingest"))
    return job.catch_up(inputs.read_file_stream(spark, data_dir))
