"""Streaming jobs that ingest the rating feed and monitor its data quality."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

from fuelstats.operators import cleaning, quality
from fuelstats.operators.joins import union_by_name
from fuelstats.operators.tally import total
from fuelstats.schema import (
    CLEAN_SCHEMA,
    RATING_COLUMNS,
    RAW_SCHEMA,
    TEXT_COLUMNS,
    require_columns,
)
from fuelstats.streaming.job import StreamJob
from fuelstats.workspace import checkpoint

FEED_SCHEMA = f"message_id bigint, issued_at timestamp_ltz, received_at timestamp_ltz, {RAW_SCHEMA}"
FEED_COLUMNS = ("message_id", "issued_at", "received_at", *RATING_COLUMNS)

_SECONDS_PER_DAY = 24 * 60 * 60

# A message is late if it arrives more than a day after it was issued.
LATE_AFTER_SECONDS = _SECONDS_PER_DAY


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``message_id``, with no time limit on redeliveries.

    Streaming deduplication has no map-side combine, so a heavily repeated message would skew one
    task. Each Arrow batch is therefore deduplicated locally first. The feed is then shuffled
    once, and the state store holds one entry per message.
    """
    require_columns(feed, FEED_COLUMNS)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            ids = batch["message_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


class CleanIngest(StreamJob):
    """Append deduplicated messages to ``ratings`` (cleaned) or ``quarantine`` (unchanged)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.ratings = self.table(
            "ratings", f"message_id bigint, received_at timestamp_ltz, {CLEAN_SCHEMA}"
        )
        self.quarantine = self.table("quarantine", f"{FEED_SCHEMA}, reasons string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = checkpoint(batch_df)
        self.ratings.append(cleaning.clean(messages), batch_id)
        self.quarantine.append(cleaning.get_rejected_rows(messages), batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


class DailyQuality(StreamJob):
    """Aggregate quality metrics by UTC issue date. Late messages update their original date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.days = self.table(
            "daily_quality",
            "feed_date date, messages bigint, redeliveries bigint, rows_clean bigint, "
            "invalid_rows_removed bigint, null_cells_raw bigint, late_messages bigint",
            keys=("feed_date",),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        feed_date = _utc_date(coalesce("issued_at", "received_at")).alias("feed_date")
        delay_micros = unix_micros("received_at") - unix_micros("issued_at")
        messages = quality.normalize_with_null_counts(
            deduplicate_messages(stream), counted=RATING_COLUMNS
        ).select(
            feed_date,
            cleaning.is_valid().alias("valid"),
            quality.NULL_CELLS,
            (delay_micros > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        )
        deliveries = stream.select(feed_date, lit(True).alias("delivery"))
        is_valid = col("valid")
        return (
            union_by_name([messages, deliveries])
            .groupBy("feed_date")
            .agg(
                count(is_valid).alias("messages"),
                (count("delivery") - count(is_valid)).alias("redeliveries"),
                count_if(is_valid).alias("rows_clean"),
                count_if(~is_valid).alias("invalid_rows_removed"),
                total(quality.NULL_CELLS).alias("null_cells_raw"),
                count_if("late").alias("late_messages"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class DuplicateDetection(StreamJob):
    """Report ratings that appear in multiple messages. Redeliveries do not count as duplicates."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        rating_schema = ", ".join(
            f"{name} {'string' if name in TEXT_COLUMNS else 'double'}"
            for name in RATING_COLUMNS
        )
        self.duplicates = self.table(
            "duplicates",
            f"{rating_schema}, first_message_id bigint, copies bigint, first_received_at timestamp_ltz, "
            "last_received_at timestamp_ltz",
            keys=RATING_COLUMNS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            cleaning.normalize(deduplicate_messages(stream))
            .groupBy(*RATING_COLUMNS)
            .agg(
                F.min("message_id").alias("first_message_id"),
                count("*").alias("copies"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
            .filter(col("copies") > 1)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.duplicates.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.duplicates.read().drop(*RATING_COLUMNS)


def _utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
