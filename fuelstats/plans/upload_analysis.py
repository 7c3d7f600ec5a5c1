"""Analyse each uploaded file as a separate dataset, batching all files into the same Spark jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from fuelstats.analysis.model_years import MIN_MODELS
from fuelstats.operators import cleaning, quality
from fuelstats.operators.bootstrap import DEFAULT_BOOTSTRAP, Bootstrap
from fuelstats.plans import ingest, metrics
from fuelstats.plans.standings import MedianBenchmarks
from fuelstats.sources import filesystem
from fuelstats.sources.tables import write_dataset
from fuelstats.sources.uploads import OK, ParsedUploads
from fuelstats.workspace import staged


def analyse_uploads(
    parsed_uploads: ParsedUploads,
    output_dir: str,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
    min_models: int = MIN_MODELS,
) -> DataFrame:
    """Overwrite ``metrics`` and ``refused_files`` in ``output_dir`` and return per-file results.

    ``metrics`` has one line of JSON per analysed file, with its ``file_id``. A file that is
    malformed or has insufficient data is rejected entirely, with the reason as its ``status``.
    """
    spark = parsed_uploads.files.sparkSession
    by = ["file_id"]
    metrics_path, rejected_path = (
        filesystem.join(output_dir, name) for name in ("metrics", "refused_files")
    )
    filesystem.require_safe_to_overwrite(spark, rejected_path)
    with staged(ingest.normalize_records(parsed_uploads)) as normalized_df:
        median_benchmarks = MedianBenchmarks.of(
            cleaning.filter_valid(normalized_df), min_models, by
        )
        metrics_df = metrics.compute_dataset_metrics(
            median_benchmarks,
            quality.compute_quality_metrics(normalized_df, by),
            bootstrap,
        )
    documents_df = metrics_df.filter(col("status") == metrics.ANALYSED).drop("status")
    metrics.write_metrics(documents_df, metrics_path)

    analysis_status_df = metrics_df.select("file_id", col("status").alias("verdict"))
    # A well-formed file with no records has no analysis status, so default to no_manufacturer.
    status = coalesce(nullif("status", lit(OK)), "verdict", lit("no_manufacturer"))
    files_df = (
        parsed_uploads.files.join(analysis_status_df, by, "left")
        .withColumn("status", status)
        .drop("verdict")
    )
    rejected_df = write_dataset(
        files_df.filter(col("status") != metrics.ANALYSED), rejected_path
    )

    stored_df = spark.read.json(
        metrics_path, schema=f"file_id bigint, {metrics.METRICS_SCHEMA}"
    )
    success_status = lit(metrics.ANALYSED).alias("status")
    results_df = stored_df.select(
        "file_id",
        success_status,
        "data_quality.rows_clean",
        *metrics.key_metric_columns(),
    )
    return results_df.unionByName(
        rejected_df.select("file_id", "status"), allowMissingColumns=True
    )
