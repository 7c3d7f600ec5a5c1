"""Build the metrics document, which holds the results of an analysis as one nested JSON object."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from fuelstats.analysis import benchmarks, change, coverage
from fuelstats.analysis.pairing import no_pairs_error, two_years
from fuelstats.operators.bootstrap import DEFAULT_BOOTSTRAP, Bootstrap
from fuelstats.operators.joins import filter_by_keys, merge_summaries
from fuelstats.plans.standings import MedianBenchmarks
from fuelstats.schema import MODEL
from fuelstats.session import run_concurrently
from fuelstats.sources import filesystem
from fuelstats.sources.tables import replacing
from fuelstats.workspace import checkpoint

ANALYSED = "analysed"
PAIRED = "paired_comparison"
INTERVAL = "bootstrap_95_ci_mpg"

# Fields of the metrics document, in output order.
METRICS_SCHEMA = f"""
    data_quality struct<
        rows_raw: bigint, rows_clean: bigint, duplicate_rows_detected: bigint,
        invalid_rows_removed: bigint, null_cells_raw: bigint>,
    years array<int>,
    source_observations_by_year map<string, bigint>,
    manufacturer_count bigint,
    model_count bigint,
    median_highway_mpg double,
    median_city_mpg double,
    median_combined_mpg double,
    year_comparison map<string, struct<
        models: bigint, median_city_mpg: double, median_highway_mpg: double,
        median_combined_mpg: double, median_fuel_intensity: double>>,
    {PAIRED} struct<
        older_year: int, newer_year: int, paired_models: bigint, median_change_mpg: double,
        {INTERVAL}: array<double>, models_improved: bigint, models_unchanged: bigint,
        models_declined: bigint, wilcoxon_statistic: double, wilcoxon_pvalue: double>,
    most_efficient_class string,
    most_efficient_class_median_mpg double,
    least_efficient_class string,
    least_efficient_class_median_mpg double,
    manufacturer_minimum_distinct_models int,
    top_manufacturer string,
    top_manufacturer_median_mpg double
"""


def compute_dataset_metrics(
    median_benchmarks: MedianBenchmarks,
    quality_df: DataFrame,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Return each dataset's ``status`` and ``METRICS_SCHEMA`` columns, populated where available.

    The status is the first match among ``no_manufacturer``, ``not_two_years``, ``no_pairs``,
    ``no_class`` and ``ANALYSED``. ``quality_df`` holds each dataset's five data quality metrics.
    """
    by = median_benchmarks.by
    spark = quality_df.sparkSession
    summary_df, paired_df = run_concurrently(
        spark,
        lambda: checkpoint(_compute_summary_metrics(median_benchmarks, quality_df)),
        lambda: checkpoint(_compute_paired_metrics(median_benchmarks, bootstrap)),
    )
    years = map_keys("source_observations_by_year").cast("array<int>")
    status = (
        when(isnull("top_manufacturer"), "no_manufacturer")
        .when(size(years) != 2, "not_two_years")
        .when(coalesce("paired_models", lit(0)) == 0, "no_pairs")
        .when(isnull("most_efficient_class"), "no_class")
        .otherwise(ANALYSED)
    )
    paired_struct = struct(
        get(years, 0).alias("older_year"),
        get(years, 1).alias("newer_year"),
        array("ci_low", "ci_high").alias(INTERVAL),
        *paired_df.drop(*by).columns,
    )
    metrics_df = merge_summaries(summary_df, paired_df, keys=by).withColumns(
        {
            "status": status,
            "years": years,
            PAIRED: paired_struct,
            "manufacturer_minimum_distinct_models": lit(median_benchmarks.min_models),
        }
    )
    leading_fields = metrics_df.select(*by, "status").schema
    return checkpoint(
        metrics_df.to(
            StructType([*leading_fields, *StructType.fromDDL(METRICS_SCHEMA)])
        )
    )


def build_metrics_document(
    median_benchmarks: MedianBenchmarks,
    quality_df: DataFrame,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Build one dataset's metrics document; raise if :func:`compute_dataset_metrics` rejects it."""
    metrics_df = compute_dataset_metrics(median_benchmarks, quality_df, bootstrap)
    metrics_row = metrics_df.first()
    years = two_years(metrics_row["years"])
    if not metrics_row[PAIRED]["paired_models"]:
        raise no_pairs_error(years)
    benchmarks.require_leaders(metrics_row, median_benchmarks.min_models)
    return metrics_df.drop("status")


def write_metrics(metrics_df: DataFrame, path: str) -> None:
    """Overwrite the JSON metrics document at ``path``, including null fields."""
    replacing(metrics_df, path).save(format="json", ignoreNullFields=False)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics document stored as single-line or multiline JSON."""
    filesystem.require_input(spark, path)
    return spark.read.json(path, schema=METRICS_SCHEMA, multiLine=True, mode="FAILFAST")


def select_paired_comparison(metrics_df: DataFrame) -> DataFrame:
    """Select the fields of the paired comparison struct as top-level columns."""
    return metrics_df.select(f"{PAIRED}.*")


def select_key_metrics(metrics_df: DataFrame) -> DataFrame:
    """Select the document's key metrics as one flat row."""
    return metrics_df.select(
        "data_quality.*",
        "manufacturer_count",
        "model_count",
        "median_highway_mpg",
        "median_city_mpg",
        "median_combined_mpg",
        *key_metric_columns(),
    )


def key_metric_columns() -> list[Column | str]:
    """Return flat columns for the paired comparison, best and worst class, and top manufacturer."""
    paired_struct = col(PAIRED)
    field_names = StructType.fromDDL(METRICS_SCHEMA)[PAIRED].dataType.names
    paired_cols = [paired_struct[name].alias(name) for name in field_names]
    interval_index = field_names.index(INTERVAL)
    paired_cols[interval_index : interval_index + 1] = [
        paired_struct[INTERVAL][0].alias("ci_low"),
        paired_struct[INTERVAL][1].alias("ci_high"),
    ]
    leaders = ("most_efficient_class", "least_efficient_class", "top_manufacturer")
    return [
        *paired_cols,
        *(name for leader in leaders for name in (leader, f"{leader}_median_mpg")),
    ]


def flatten_deterministic_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return one row per leaf with its dotted ``path``, excluding the randomised bootstrap CI."""
    deterministic_df = metrics_df.withColumn(PAIRED, col(PAIRED).dropFields(INTERVAL))
    leaves = (
        _flatten_leaves(lit(f.name), col(f.name), f.dataType)
        for f in deterministic_df.schema
    )
    return deterministic_df.select(inline(concat(*leaves)))


def _compute_summary_metrics(
    median_benchmarks: MedianBenchmarks, quality_df: DataFrame
) -> DataFrame:
    by = median_benchmarks.by
    years_df = median_benchmarks.years
    year_counts_df = median_benchmarks.model_years.groupBy(*by, "year").agg(
        F.sum("configurations").alias("rows")
    )
    year_metrics = struct(*years_df.drop(*by, "year").columns)
    return merge_summaries(
        quality_df.select(
            *by, struct(*quality_df.drop(*by).columns).alias("data_quality")
        ),
        year_counts_df.groupBy(*by).agg(
            _map_by_year(col("rows")).alias("source_observations_by_year")
        ),
        median_benchmarks.model_years.groupBy(*by).agg(*coverage.name_counts()),
        coverage.overall_medians(median_benchmarks.kinds, by),
        years_df.groupBy(*by).agg(_map_by_year(year_metrics).alias("year_comparison")),
        benchmarks.find_leaders(
            median_benchmarks.classes, median_benchmarks.manufacturers, by
        ),
        keys=by,
    )


def _compute_paired_metrics(
    median_benchmarks: MedianBenchmarks, bootstrap: Bootstrap
) -> DataFrame:
    """Summarise MPG change for models rated in exactly two years (a two-year dataset's pairs)."""
    by = median_benchmarks.by
    mpg_col = "median_combined_mpg"
    mpg_change = (max_by(mpg_col, "year") - min_by(mpg_col, "year")).alias("change_mpg")
    model_groups = median_benchmarks.model_years.dropna(subset=MODEL).groupBy(
        *by, *MODEL
    )
    pairs_df = model_groups.agg(mpg_change, count("*").alias("years")).filter(
        col("years") == 2
    )
    if by:
        # Most small datasets are rejected for having no eligible manufacturer; skip their bootstrap.
        pairs_df = filter_by_keys(
            pairs_df, checkpoint(median_benchmarks.manufacturers.select(*by).distinct())
        )
    changes = change.get_change_distribution(pairs_df, *by)
    return merge_summaries(
        change.summarize_changes_with_test(changes),
        bootstrap.interval(changes),
        keys=by,
    )


def _map_by_year(value: Column) -> Column:
    entries = collect_list(struct(col("year").cast("string"), value))
    return map_from_entries(sort_array(entries))


def _flatten_leaves(path: Column, value: Column, data_type: DataType) -> Column:
    """Recursively flatten ``value`` into an array of (path, number_value, text_value) structs."""

    def flatten_child(
        segment: Column | str, child: Column, child_type: DataType
    ) -> Column:
        return _flatten_leaves(concat_ws(".", path, lit(segment)), child, child_type)

    match data_type:
        case StructType():
            return concat(
                *(flatten_child(f.name, value[f.name], f.dataType) for f in data_type)
            )
        case ArrayType():
            return flatten(
                transform(
                    value, lambda item, i: flatten_child(i, item, data_type.elementType)
                )
            )
        case MapType():
            nested = transform_values(
                value, lambda key, item: flatten_child(key, item, data_type.valueType)
            )
            return flatten(map_values(nested))
    number, text = (
        (lit(None), value) if isinstance(data_type, StringType) else (value, lit(None))
    )
    return array(
        struct(
            path.alias("path"),
            number.cast("double").alias("number_value"),
            text.cast("string").alias("text_value"),
        )
    )
