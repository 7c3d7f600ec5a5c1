"""Run the fuel-economy jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fuelstats.analysis import coverage
from fuelstats.analysis.model_years import MIN_MODELS
from fuelstats.analysis.pairing import get_comparison_years
from fuelstats.errors import InputError
from fuelstats.operators.bootstrap import DEFAULT_BOOTSTRAP, Bootstrap
from fuelstats.plans import full_analysis, ingest, metrics, sql_report
from fuelstats.plans.full_analysis import Outputs
from fuelstats.plans.rating_versions import ratings_as_of
from fuelstats.queries import paired, preparation, rankings, reports, streams, trends
from fuelstats.session import build_session
from fuelstats.sources import csv, filesystem, tables, uploads
from fuelstats.workspace import staged


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (preparation, rankings, paired, trends, reports, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with a message instead of a stack trace."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.run(spark, options)
    except (InputError, FileNotFoundError) as error:
        raise SystemExit(f"fuelstats: {error}") from error


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the whole analysis on a CSV file or folder and print its metrics."""
    bootstrap = Bootstrap(options.resamples, options.seed)
    statements = _read_statements(options.sql) if options.sql else None
    paths = options.csv_path, options.output_dir
    metrics_df = full_analysis.run_analysis(
        spark, *paths, bootstrap, options.min_models, statements, options.plain_csv
    )
    (metrics_json,) = metrics_df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).first()
    print(json.dumps(json.loads(metrics_json), indent=2, ensure_ascii=False))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL files against the "vehicles" table of an analysis and save the results."""
    tables.open_table(
        spark, Outputs(options.analysis_dir).table, sql_report.VEHICLES_TABLE
    )
    for result in sql_report.write_report(
        spark, _read_statements(options.files), options.report_dir
    ):
        _show(result.title, result.rows)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Inspect the stored outputs of an analysis."""
    outputs = Outputs(options.analysis_dir)
    with staged(csv.read_clean_csv(spark, outputs.clean_csv)) as vehicles:
        _show("Clean data", coverage.clean_profile(vehicles))
        _show("Years", coverage.year_coverage(vehicles).orderBy("year"))
        review = full_analysis.review_pairs(vehicles, get_comparison_years(vehicles))
    _show("Paired models", review.description)
    _show("Class medians", review.class_medians)
    _show(
        "Saved comparison",
        metrics.select_paired_comparison(metrics.read_metrics(spark, outputs.metrics)),
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files with differing headers into one clean table."""
    validated_files = uploads.from_folder(spark, options.csv_dir)
    ratings, rejected = ingest.ingest_files(validated_files, options.output_dir)
    print(f"Loaded {ratings.count()} ratings; rejected {rejected.count()} files")


def _faults(spark: SparkSession, options: argparse.Namespace) -> None:
    """Locate the unclosed quotes and overlong records in a CSV file or folder."""
    errors_df = csv.find_faults(spark, options.csv_path).orderBy(
        "file_name", "record_number"
    )
    _show("Faults", errors_df, options.save)


def _as_of(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the clean ratings as of a timestamp, from a stored version history."""
    timestamp = (
        options.time if options.time.tzinfo else options.time.replace(tzinfo=UTC)
    )
    ratings = ratings_as_of(tables.read_table(spark, options.versions_path), timestamp)
    _show(f"Ratings as of {timestamp}", ratings, options.save)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one ready-made query on a folder of rating tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise InputError(f"There is no query {options.name}; see the command 'list'")
    writes_output = "output_dir" in inspect.signature(query).parameters
    if writes_output and not options.output_dir:
        raise InputError(
            f"{options.name} stores its outputs; say where with --output-dir"
        )
    kwargs = {"output_dir": options.output_dir} if writes_output else {}
    _show(options.name, query(spark, options.data_dir, **kwargs), options.save)
    if writes_output:
        print(f"Stored in {filesystem.qualify_path(spark, options.output_dir)}")


def _read_statements(files: Sequence[Path]) -> list[sql_report.Statement]:
    return [
        sql_report.Statement.titled_by_comment(file.read_text("utf-8"))
        for file in files
    ]


def _show(title: str, df: DataFrame, save_path: str | None = None) -> None:
    print(title)
    (tables.write_dataset(df, save_path) if save_path else df).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fuelstats", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="how much Spark logs, such as WARN"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    analyze = add_command("analyze", _analyze, "csv_path", "output_dir")
    analyze.add_argument("--resamples", type=int, default=DEFAULT_BOOTSTRAP.resamples)
    analyze.add_argument("--seed", type=int, default=DEFAULT_BOOTSTRAP.seed)
    analyze.add_argument("--min-models", type=int, default=MIN_MODELS)
    analyze.add_argument(
        "--sql", nargs="+", type=Path, help="run these, not the standard queries"
    )
    analyze.add_argument(
        "--plain-csv", action="store_true", help="do not gzip the clean CSV"
    )
    sql = add_command("sql", _sql, "analysis_dir", "report_dir")
    sql.add_argument(
        "files", nargs="+", type=Path, help="one statement each, titled by comment"
    )
    add_command("review", _review, "analysis_dir")
    add_command("ingest", _ingest, "csv_dir", "output_dir")
    query = add_command("query", _query, "name", "data_dir")
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    as_of = add_command("as-of", _as_of, "versions_path")
    as_of.add_argument(
        "time", type=datetime.fromisoformat, help="ISO 8601; UTC unless it says so"
    )
    for command_parser in (query, as_of, add_command("faults", _faults, "csv_path")):
        command_parser.add_argument(
            "--save", help="replace this Parquet dataset with the whole result"
        )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser
