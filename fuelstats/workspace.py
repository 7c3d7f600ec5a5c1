"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fuelstats.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A Parquet row group is the smallest unit that can be assigned to a scan task.
_ROW_GROUP_BYTES = 8 * 1024**2


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    at exit. On a cluster, other nodes could not read such a directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fuelstats-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputing a DataFrame that is reused."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet files that are deleted when the context exits.

    Prefer this to a checkpoint for wide tables, since readers benefit from column pruning.
    """
    spark = rows.sparkSession
    staging_dir = new_folder(spark, "staging")
    rows.write.mode("errorifexists").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(staging_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
