"""Streaming job that ingests uploaded CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, sha2

from fuelstats.operators import cleaning
from fuelstats.operators.joins import filter_by_keys, union_by_name
from fuelstats.schema import CLEAN_SCHEMA, require_columns
from fuelstats.sources import uploads
from fuelstats.streaming.job import StreamJob
from fuelstats.workspace import checkpoint

UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ltz, content string"
)

# Load log status for an upload with the same file name and content as an earlier one.
RESENT = "resent"


class FileIngest(StreamJob):
    """Load or reject each file version exactly once, and log the status of every upload.

    A version is identified by file name and content. The load log stores a digest of each version
    and is the job's only state, so duplicate uploads are detected without shuffling their content.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.ratings = self.table(
            "ratings", f"file_id bigint, file_name string, {CLEAN_SCHEMA}"
        )
        self.log = self.table(
            "load_log",
            "file_id bigint, file_name string, received_at timestamp_ltz, digest string, "
            "status string, missing_columns string",
            clustered_by=("file_name",),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        require_columns(stream, ("file_id", "file_name", "received_at", "content"))
        return stream

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version_keys = ["file_name", "digest"]
        digest = coalesce(sha2("content", 256), lit("lost"))
        upload_metadata = checkpoint(
            batch_df.withColumn("digest", digest).drop("content")
        )
        versions = checkpoint(
            upload_metadata.groupBy(*version_keys).agg(
                F.min("file_id").alias("file_id")
            )
        )
        previous_entries = self.log.read(
            batch_id - 1, only=versions.select(*version_keys)
        )
        processed = previous_entries.filter(col("status") != RESENT)
        new_file_ids = checkpoint(
            versions.join(processed, version_keys, "left_anti").select("file_id")
        )
        validated = uploads.from_table(
            filter_by_keys(batch_df, new_file_ids), "file_id", "file_name"
        )
        statuses = validated.files.drop("file_name")
        log_entries = upload_metadata.join(statuses, "file_id", "left").fillna(
            {"status": RESENT}
        )
        self.ratings.append(cleaning.clean(validated.records), batch_id)
        self.log.append(log_entries, batch_id)

    def rejected_files(self) -> DataFrame:
        """Return the log entries of rejected file versions, with the reason in ``status``."""
        return self.log.read().filter(~col("status").isin(uploads.OK, RESENT))

    def result(self) -> DataFrame:
        """Summarize uploads, versions and loaded rows by file name."""
        status = col("status")
        log_entries = self.log.read().select("file_name", status)
        loaded_ratings = self.ratings.read(self.log.latest_version()).select(
            "file_name", "combined_mpg"
        )
        return (
            union_by_name([log_entries, loaded_ratings])
            .groupBy("file_name")
            .agg(
                count(status).alias("uploads"),
                count_if(status == uploads.OK).alias("versions_loaded"),
                count_if(~status.isin(uploads.OK, RESENT)).alias("versions_rejected"),
                count("combined_mpg").alias("rows_loaded"),
                avg("combined_mpg").alias("avg_combined_mpg"),
            )
        )
