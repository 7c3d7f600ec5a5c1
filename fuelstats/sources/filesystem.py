"""Path utilities for any storage that Spark supports, built on the Hadoop FileSystem API."""

import os
import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from fuelstats.errors import InputError

# Entries created by a Spark write: data files, partitions, markers, checksums and staging.
_DATASET_ENTRY_GLOB = (
    "{part-[0-9]*,*=*,_SUCCESS,_temporary,__magic*,.*.crc,.spark-staging-*}"
)

_GLOB_CHARACTERS = "*?[]{}"


def join(folder: str | os.PathLike, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return posixpath.join(os.fspath(folder), *segments)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI."""
    return resolve_hadoop_path(spark, path)[1].toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def find_hidden_paths(spark: SparkSession, folder: str, name_pattern: str) -> set[str]:
    """Recursively find matches that Spark skips because a path segment starts with _ or a dot."""
    hidden, parts = set(), [name_pattern]
    while _glob_status(spark, join(folder, *"*" * len(parts))):
        for i, part in enumerate(parts):
            hidden.update(
                glob(spark, join(folder, *parts[:i], f"[_.]{part}", *parts[i + 1 :]))
            )
        parts.insert(0, "*")
    return hidden


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if nothing matches ``path``."""
    if not _glob_status(spark, path):
        raise InputError(f"No input found at {path}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` unless ``path`` is unused or has only complete or partial Spark output.

    Spark clears a directory on overwrite, so this guards against data loss from a mistyped path.
    """
    if set(path) & set(_GLOB_CHARACTERS):
        raise InputError(
            f"{path} could not be read back: {_GLOB_CHARACTERS} make it a pattern"
        )
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    patterns = [path, join(path, "*=*")] if fs.isDirectory(hadoop_path) else []
    if fs.isFile(hadoop_path) or any(
        _has_non_dataset_entries(spark, p) for p in patterns
    ):
        raise InputError(
            f"{path} holds other files than a dataset and will not be replaced"
        )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files and directory trees that match ``path``."""
    fs, _ = resolve_hadoop_path(spark, path)
    summaries = (
        fs.getContentSummary(status.getPath()) for status in _glob_status(spark, path)
    )
    return sum(summary.getLength() for summary in summaries)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _has_non_dataset_entries(spark: SparkSession, dir_pattern: str) -> bool:
    dataset_entries = _glob_status(spark, join(dir_pattern, _DATASET_ENTRY_GLOB))
    return len(dataset_entries) < len(_glob_status(spark, join(dir_pattern, "*")))
