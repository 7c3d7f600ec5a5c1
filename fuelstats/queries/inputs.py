"""Readers for the query input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis.model_years import compute_model_year_mpg
from fuelstats.analysis.pairing import Years, pair_models
from fuelstats.operators import cleaning
from fuelstats.sources.tables import read_stream, read_table, table_path
from fuelstats.streaming.feed import FEED_SCHEMA
from fuelstats.streaming.files import UPLOAD_SCHEMA

# The model years that the two-year tables cover.
STUDY_YEARS = Years(1999, 2008)


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``ratings_raw``, the two-year source table with all values as raw strings."""
    return read_table(
        spark, table_path(data_dir, "ratings_raw"), spread_by=["displ", "cty", "hwy"]
    )


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``ratings_raw``."""
    return cleaning.clean(read_raw_ratings(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str, years: Years) -> DataFrame:
    """Return the models in ``ratings_raw`` that were rated in both years."""
    return pair_models(
        compute_model_year_mpg(years.restrict(read_vehicles(spark, data_dir))), years
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rating_history``, a typed multi-year extract keyed by ``config_id``."""
    return read_table(spark, table_path(data_dir, "rating_history"))


def read_history_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``rating_history``."""
    return cleaning.clean(read_history(spark, data_dir), null_tokens=False)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rating_revisions``, the publisher's upserts and deletions for ``rating_history``."""
    return read_table(spark, table_path(data_dir, "rating_revisions"))


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rating_files``, which has one row per uploaded CSV file."""
    return read_table(
        spark, table_path(data_dir, "rating_files"), spread_by=["file_id"]
    )


def read_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rating_files`` as a stream."""
    return read_stream(spark, table_path(data_dir, "rating_files"), UPLOAD_SCHEMA)


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rating_feed`` as a stream of rating messages, which may contain duplicates."""
    return read_stream(spark, table_path(data_dir, "rating_feed"), FEED_SCHEMA)
