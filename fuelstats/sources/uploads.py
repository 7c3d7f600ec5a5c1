"""Parse CSV uploads with per-file headers, from the rows of a table or the files in a directory.

Spark's CSV reader applies one header to all files and cannot reject an individual file, so uploads
are split into records and cells by :mod:`fuelstats.sources.csv_syntax`.
"""

from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    format_string,
    greatest,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    size,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fuelstats.functions.cells import NULL_TOKENS
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.joins import join_lookup
from fuelstats.operators.ordering import WEIGHT_BEFORE, with_running_total
from fuelstats.schema import RATING_COLUMNS
from fuelstats.sources import csv, csv_syntax, filesystem
from fuelstats.sources.csv_splits import cut_records
from fuelstats.sources.csv_syntax import CLOSED_CELL, LINE_END, NEXT_RECORD, cells_of
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

OK = "ok"

# Array column holding a record's non-rating cells, in the order of its file's header.
EXTRA_CELLS = "extra_cells"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CSV_NAMES = "*.[cC][sS][vV]"

# Files are split into blocks of records. Blocks after the first are repartitioned across tasks.
_RECORDS_PER_BLOCK = 2_000


class ParsedUploads(NamedTuple):
    """The ``status`` and ``missing_columns`` of each upload, and the records of the valid uploads.

    The status is the first match among ``empty``, ``missing_columns``, ``malformed`` (an unclosed
    quote, or a record with more cells than the header) and ``ok``. Cells are strings, mapped to the
    rating columns by their file's header. The first occurrence of a duplicate column name is used,
    and short records are padded with nulls.
    """

    files: DataFrame
    records: DataFrame


def from_table(uploads: DataFrame, *keep_cols: str) -> ParsedUploads:
    """Validate and parse each row's ``content`` in one pass, preserving ``keep_cols``."""
    block_pattern = lit(rf"\G(?:{NEXT_RECORD}){{1,{_RECORDS_PER_BLOCK}}}+")
    block_array = when(
        col("status") == OK, regexp_extract_all("content", block_pattern, 0)
    )
    file_cols = [*keep_cols, "status", "missing_columns"]
    exploded = posexplode_outer(block_array).alias("_block_number", "_block")
    blocks = checkpoint(
        _with_column_positions(inspect_uploads(uploads)).select(
            *file_cols, "_layout", exploded
        )
    )
    is_first = coalesce("_block_number", lit(0)) == 0
    records = regexp_extract_all("_block", lit(rf"\G{NEXT_RECORD}"), 1)
    raw_df = (
        blocks.filter(is_first)
        .unionByName(blocks.filter(~is_first).repartition(*keep_cols, "_block_number"))
        .select(
            *keep_cols,
            "_layout",
            "_block_number",
            posexplode(records).alias("_number", "text"),
        )
        .filter(~is_first | (col("_number") > 0))
    )
    return ParsedUploads(
        blocks.filter(is_first).select(*file_cols), _parse_records(raw_df, *keep_cols)
    )


def from_folder(spark: SparkSession, folder: str) -> ParsedUploads:
    """Validate and parse every ``.csv`` file (case-insensitive, any size) under ``folder``.

    Each file gets a ``file_name`` and a ``file_id``, the join key to its records. Spark cannot read
    paths with a segment that starts with ``_`` or a dot; those files get the status ``hidden_name``.
    """
    lines = csv.read_lines(spark, folder, _CSV_NAMES)
    parsed = cut_records(lines)
    metadata = {
        _uri_to_path(uri): (None, False, 0, 0, False) for uri in lines.inputFiles()
    }
    for path in filesystem.find_hidden_paths(spark, folder, _CSV_NAMES):
        metadata[filesystem.resolve_hadoop_path(spark, path)[1].toUri().getPath()] = (
            None,
            False,
            0,
            0,
            True,
        )
    for file_id, (uri, summary) in parsed.files.items():
        file_stats = (bool(summary.ends_open), summary.records, summary.most_commas + 1)
        metadata[_uri_to_path(uri)] = (file_id, *file_stats, False)
    metadata_df = literal_table(
        spark,
        [(name, *values) for name, values in metadata.items()],
        "file_name string, file_id bigint, unclosed boolean, records bigint, widest bigint, "
        "hidden boolean",
    ).withColumn("file_id", coalesce("file_id", xxhash64("file_name")))
    is_malformed = col("unclosed") | (col("widest") > size("header"))
    files = _with_status(
        metadata_df.join(parsed.headers, "file_id", "left"), is_malformed
    )
    status = when(col("hidden"), "hidden_name").otherwise(col("status")).alias("status")
    valid_files = _with_column_positions(files.filter(col("status") == OK)).select(
        "file_id", "records", "_layout"
    )
    return ParsedUploads(
        files.select("file_id", "file_name", status, "missing_columns"),
        _parse_records(
            join_lookup(parsed.records, valid_files, ["file_id"], weight="records"),
            "file_id",
        ),
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Validate ``content`` and add ``header``, ``status``, ``missing_columns`` and ``records``."""
    record_count = regexp_count("content", lit(rf"\G{NEXT_RECORD}")).cast("bigint") - 1
    validated_df = _with_status(_with_header(uploads), ~_is_well_formed())
    return validated_df.withColumn("records", when(col("status") == OK, record_count))


def find_faults(uploads: DataFrame) -> DataFrame:
    """Locate every unclosed quote and every record with too many cells in ``content``.

    The header is record 0. ``line_number`` is the 1-based line on which the record starts.
    """
    matches = regexp_extract_all("content", lit(rf"\G{NEXT_RECORD}"), 0)
    exploded = posexplode(when(~_is_well_formed(), matches)).alias(
        "record_number", "piece"
    )
    record = regexp_replace("piece", rf"\A{LINE_END}++", "")
    records = _with_header(uploads).select(
        "file_id", size("header").alias("width"), exploded
    )
    records = records.select(
        "file_id",
        col("record_number").cast("bigint"),
        regexp_count("piece", lit("\n")).alias("feeds"),
        regexp_count(record, lit("\n")).alias("inner_feeds"),
        *csv_syntax.fault_columns(
            col("width"),
            when(csv_syntax.is_closed(record), csv_syntax.cell_count(record)),
        ),
    )
    offsets_df = with_running_total(
        GroupedRows.of(records, ["file_id"]), ["record_number"], col("feeds")
    )
    line = (col(WEIGHT_BEFORE) + col("feeds") - col("inner_feeds") + 1).alias(
        "line_number"
    )
    return offsets_df.dropna(subset="fault").select(
        "file_id", "record_number", line, "fault", "expected_cells", "found_cells"
    )


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _with_header(uploads: DataFrame) -> DataFrame:
    """Strip the byte order mark and add ``header``, which is null if there are no records."""
    content = col("content")
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    first_record = regexp_extract(content, rf"\A{NEXT_RECORD}", 1)
    return (
        uploads.withColumn("content", without_bom.otherwise(content))
        .withColumn("header", nullif(first_record, lit("")))
        .withColumn("header", cells_of(col("header")))
    )


def _is_well_formed() -> Column:
    pattern = rf"\A(?:{CLOSED_CELL}(?:,{CLOSED_CELL}){{0,%d}}+(?:{LINE_END}|\z))*+\z"
    return rlike(
        "content", format_string(pattern, greatest(size("header") - 1, lit(0)))
    )


def _with_status(files: DataFrame, is_malformed: Column) -> DataFrame:
    missing = array_except(lit(sorted(RATING_COLUMNS)), "header")
    status = (
        when(isnull("header"), "empty")
        .when(size(missing) > 0, "missing_columns")
        .when(is_malformed, "malformed")
        .otherwise(OK)
    )
    missing_names = when(size(missing) > 0, array_join(missing, ", "))
    return files.withColumns({"status": status, "missing_columns": missing_names})


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add ``_layout``: the 1-based header positions of the rating columns, then of all others."""
    names = lit(list(RATING_COLUMNS))
    positions = transform(names, lambda name: array_position("header", name)).cast(
        "array<int>"
    )
    all_positions = sequence(lit(1), size("header"))
    return files.withColumn("_layout", array_union(positions, all_positions))


def _parse_records(records: DataFrame, *keep_cols: str) -> DataFrame:
    def get_extra_cell(position: Column) -> Column:
        cell = try_element_at("_cells", position)
        return when(~cell.isin(*NULL_TOKENS), cell)

    extra_positions = F.slice("_layout", len(RATING_COLUMNS) + 1, size("_layout"))
    return records.withColumn("_cells", cells_of(col("text"))).select(
        *keep_cols,
        *(
            try_element_at("_cells", col("_layout")[index]).alias(name)
            for index, name in enumerate(RATING_COLUMNS)
        ),
        transform(extra_positions, get_extra_cell).alias(EXTRA_CELLS),
    )
