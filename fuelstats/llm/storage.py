"""Access shared storage from Python tasks through any Arrow filesystem, such as NFS, HDFS or S3."""

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from fuelstats.sources import filesystem


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an escaped, absolute URI that names the same location on every node."""
    return filesystem.resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a Hadoop URI and the path within that filesystem."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
