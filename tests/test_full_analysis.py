"""End-to-end tests for the analysis and SQL report, mostly run through the CLI."""

import json
import shutil
from pathlib import Path

import pytest

from fuelstats import cli
from fuelstats.plans import metrics
from fuelstats.queries import reports
from fuelstats.workspace import staged
from tests.builders import (
    as_text,
    make_csv_text,
    make_panel,
    make_rating,
    make_vehicles_df,
    write_table,
)
from tests.compare import collect_rows


def write_input(directory: Path, text: str) -> str:
    path = directory / "ratings.csv"
    path.write_text(text)
    return str(path)


def list_part_files(directory: Path) -> set[Path]:
    return {path.relative_to(directory) for path in directory.rglob("part-*")}


def read_stored_document(directory: Path) -> dict:
    (file,) = (directory / "metrics").glob("*.json")
    return json.loads(file.read_text())


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No input found"):
        cli.main(["analyze", str(tmp_path / "absent.csv"), str(tmp_path / "outputs")])


def test_review_of_unsuitable_ratings_overwrites_stale_output(spark, tmp_path):
    def run_review(rows):
        write_table(tmp_path, "ratings_raw", map(as_text, rows))
        summary_df = reports.paired_analysis_review(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        metrics_df = spark.read.parquet(
            str(tmp_path / "out" / "review" / metrics.PAIRED)
        )
        return {row.pairs for row in summary_df.collect()}, metrics_df.select(
            "paired_models", "reason"
        )

    pair_counts, metrics_df = run_review(make_panel())
    assert (pair_counts, collect_rows(metrics_df)) == ({7}, [(7, None)])
    pair_counts, metrics_df = run_review([make_rating()])
    reason = "Pairing needs exactly two years; the clean rows hold [2008]"
    assert (pair_counts, collect_rows(metrics_df)) == ({0}, [(None, reason)])
    assert metrics.read_metrics(spark, str(tmp_path / "out" / "metrics")).isEmpty()
    class_medians_df = spark.read.parquet(
        str(tmp_path / "out" / "review" / "class_medians")
    )
    assert collect_rows(class_medians_df) == [("wagon", 1, 13.33, 1)]


def test_faults_command_lists_csv_parse_errors(spark, tmp_path, capsys):
    cli.main(["faults", write_input(tmp_path, 'a,b\n1,2,3\n"4')])
    stdout = capsys.readouterr().out
    assert stdout.index("too_many_cells") < stdout.index("unclosed_quote")


def test_write_query_requires_and_prints_output_dir(
    spark, sample_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="--output-dir"):
        cli.main(["query", "rating_version_history", sample_dir])
    cli.main(
        ["query", "rating_version_history", sample_dir, "--output-dir", str(tmp_path)]
    )
    assert capsys.readouterr().out.endswith(f"Stored in file:{tmp_path}\n")
    cli.main(["as-of", str(tmp_path / "rating_versions"), "2025-02-01"])
    assert capsys.readouterr().out.startswith("Ratings as of 2025-02-01 00:00:00+00:00")


def test_ingest_reads_directory_recursively(spark, tmp_path, capsys):
    (tmp_path / "in" / "site").mkdir(parents=True)
    (tmp_path / "in" / "site" / "good.csv").write_text(make_csv_text(make_panel()))
    (tmp_path / "in" / "bad.csv").write_text("model\nx\n")
    cli.main(["ingest", str(tmp_path / "in"), str(tmp_path / "out")])
    assert capsys.readouterr().out == "Loaded 26 ratings; rejected 1 files\n"


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "\nyear_coverage: Count configurations" in capsys.readouterr().out
    cli.main(["query", "year_coverage", sample_dir, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
