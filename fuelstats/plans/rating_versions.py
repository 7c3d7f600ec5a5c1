"""Build an SCD Type 2 history of the ratings so that past benchmarks can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from fuelstats.operators import cleaning
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.joins import join_lookup, union_by_name
from fuelstats.operators.ordering import WEIGHT_BEFORE, with_running_total
from fuelstats.plans.revisions import events
from fuelstats.schema import CLEAN_COLUMNS
from fuelstats.workspace import checkpoint


def build_version_history(history_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return one row per clean extract row and per valid upsert, with ``version`` starting at 1.

    A version is valid over [``valid_from``, ``valid_to``), ending at the configuration's next
    upsert or deletion; a null bound is open-ended. Upserts superseded at the same timestamp have
    an empty validity interval and are dropped. A configuration may have any number of revisions.
    """
    grouped_events = GroupedRows.of(
        events(revisions_df).dropDuplicates(["revision_id"]), ["config_id"]
    )
    order_cols = ["revised_at", "revision_id"]
    indexed_df = with_running_total(
        grouped_events, order_cols, lit(1)
    ).withColumnRenamed(WEIGHT_BEFORE, "place")
    indexed_df = checkpoint(indexed_df)
    end_times_df = indexed_df.select("config_id", col("place") - 1, "revised_at")
    end_times_df = end_times_df.toDF("config_id", "place", "valid_to")

    initial_df = cleaning.clean(history_df, null_tokens=False).select(
        "config_id", *CLEAN_COLUMNS
    )
    initial_df = initial_df.withColumn("version", lit(1).cast("bigint"))
    upserts_df = (
        indexed_df.filter(~col("withdrawn"))
        .join(end_times_df, ["config_id", "place"], "left")
        .filter(~col("valid_to").eqNullSafe(col("revised_at")))
    )
    upsert_counts_df = upserts_df.groupBy("config_id").count()
    offsets_df = upsert_counts_df.join(
        initial_df.select("config_id", "version"), "config_id", "left"
    )
    upserts_df = with_running_total(
        grouped_events.with_rows(upserts_df), order_cols, lit(1)
    )
    upserts_df = join_lookup(
        upserts_df, offsets_df.fillna({"version": 0}), ["config_id"], weight="count"
    )
    return union_by_name(
        [
            initial_df.join(end_times_df.filter(col("place") < 0), "config_id", "left"),
            upserts_df.withColumn("version", col("version") + col(WEIGHT_BEFORE) + 1),
        ]
    ).select(
        "config_id",
        "version",
        "revision_id",
        col("revised_at").alias("valid_from"),
        "valid_to",
        *CLEAN_COLUMNS,
    )


def ratings_as_of(versions_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the clean ratings as of ``timestamp`` from stored :func:`build_version_history` rows."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
    return versions_df.filter(has_started & not_expired).select(
        "config_id", *CLEAN_COLUMNS
    )
