"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from fuelstats.sources import filesystem
from fuelstats.workspace import new_folder

# Composite key for positions within a text, so they never join to another text with the same id.
TEXT_KEY = ["doc_id", "variant"]
TEXT_KEY_SCHEMA = "doc_id bigint, variant int"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping rows with no id."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols)
    return texts.filter(col("doc_id").isNotNull())


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Extend ``select_texts`` with ``variant``, a hash that distinguishes texts sharing an id."""
    return select_texts(docs, *extra_cols).withColumn("variant", F.hash("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the text key and all input columns, nested in ``row`` to avoid name collisions."""
    return select_keyed_texts(docs, struct("*").alias("row")).drop("text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join narrow rows to a lookup table with one wide row per key, salting to handle skew.

    Rows that share a key are spread across all partitions. The matching lookup row is replicated
    only for the salt values that occur.
    """
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted_df.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes.

    Operators persist the results they still need to the shared folder, so peak disk usage is
    that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
