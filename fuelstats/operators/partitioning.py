"""Repartition before aggregating on high-cardinality keys.

Spark runs a partial aggregation in the scan task, holding every distinct key of a split in memory.
A Parquet split may have ten million keys, and the row count barely drops. Shuffling first lets rows
stream through the scan and aggregates them in a number of tasks that scales with the input size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fuelstats.sources import filesystem

TASK_BYTES_SETTING = "spark.fuelstats.groupingTaskBytes"
DEFAULT_TASK_BYTES = 4 * 1024**2

# Approximate number of files sampled to estimate the input size. Does not affect results.
_FILES_PER_ESTIMATE = 32

# A Parquet split of this size holds 1-2 million ratings. Spark counts each file as at least 4 MB.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 * 1024**2
_SMALL_FILES_PER_SPLIT = 4


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys``, with one partition per few megabytes of input files.

    Returns ``df`` unchanged if its scan tasks are already that small or it has no input files.
    """
    num_tasks = grouping_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def grouping_task_count(df: DataFrame) -> int:
    """Return the task count for the input size, or 0 unless it exceeds the default parallelism."""
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_tasks = _estimate_input_bytes(df) // task_bytes
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else 0


def has_large_splits(df: DataFrame) -> bool:
    """Return whether each scan task of ``df`` reads at least a few megabytes of file data."""
    return grouping_task_count(df) > len(df.inputFiles()) // _SMALL_FILES_PER_SPLIT


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's split size so that scan tasks can sort or group in memory."""
    original_value = spark.conf.get(_SPLIT_SETTING)
    original_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
    )
    spark.conf.set(_SPLIT_SETTING, min(original_bytes, _SMALL_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_value)


def _estimate_input_bytes(df: DataFrame) -> int:
    files = sorted(df.inputFiles())
    sampled_files = files[:: max(1, len(files) // _FILES_PER_ESTIMATE)]
    sampled_bytes = sum(
        filesystem.file_size(df.sparkSession, uri) for uri in sampled_files
    )
    return sampled_bytes * len(files) // max(1, len(sampled_files))
