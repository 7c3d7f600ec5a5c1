"""Test data builders. All names, ratings and data errors are synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fuelstats.operators.cleaning import clean
from fuelstats.schema import NUMBER_COLUMNS, RATING_COLUMNS, RATING_TYPES, TEXT_COLUMNS

# Combined fuel consumption is 0.55/11 + 0.45/18 = 0.075 gallons per mile.
BASE_RATING = {
    "manufacturer": "tessaly",
    "model": "ridgeback",
    "displ": 5.3,
    "year": 2008,
    "cyl": 8,
    "trans": "auto(k7)",
    "drv": "r",
    "cty": 11,
    "hwy": 18,
    "fl": "d",
    "class": "wagon",
}

# Manufacturer, model, class, drivetrain, displacement (L), and combined MPG per configuration in
# the earlier and later year. The medians change by +4, 0, +3, -3, +1, +6 and +2. Sedge and holm
# are unpaired, and cedar has the most efficient models but too few of them to be ranked.
PANEL = [
    ("alder", "fern", "coupe", "f", 1.6, [30, 32, 40], [36]),
    ("alder", "moss", "coupe", "f", 1.8, [27], [27, 27]),
    ("alder", "reed", "van", "r", 2.4, [20, 22], [24]),
    ("alder", "sedge", "van", "r", 2.8, [17], []),
    ("birch", "crag", "van", "4", 3.5, [24], [20, 22]),
    ("birch", "dune", "truck", "4", 4.6, [12, 12, 12, 16], [13]),
    ("birch", "fell", "truck", "4", 5.2, [14], [16, 20, 26]),
    ("cedar", "glen", "coupe", "f", 1.0, [44], [46]),
    ("cedar", "holm", "coupe", "f", 1.2, [], [50]),
]
HEADER = ",".join(RATING_COLUMNS)
START = datetime(2025, 1, 1, tzinfo=UTC)

_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "int": pa.int32()}
_RAW_FIELDS = [(name, pa.string()) for name in RATING_COLUMNS]
_TYPED_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in RATING_TYPES.items()]
SCHEMAS = {
    "ratings_raw": _RAW_FIELDS,
    "rating_history": [
        ("config_id", pa.int64()),
        *_TYPED_FIELDS,
        ("remarks", pa.string()),
    ],
    "rating_revisions": [
        ("revision_id", pa.int64()),
        ("config_id", pa.int64()),
        ("revised_at", _TIMESTAMP),
        ("change_kind", pa.string()),
        *_TYPED_FIELDS,
    ],
    "rating_feed": [
        ("message_id", pa.int64()),
        ("issued_at", _TIMESTAMP),
        ("received_at", _TIMESTAMP),
        *_RAW_FIELDS,
    ],
    "rating_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", _TIMESTAMP),
        ("content", pa.string()),
    ],
}


def make_rating(kind: str | None = BASE_RATING["class"], **overrides) -> dict:
    """Return the base rating with ``overrides`` applied; ``kind`` sets the ``class`` column."""
    return {**BASE_RATING, "class": kind, **overrides}


def as_text(row: Mapping) -> dict:
    """Convert a row's non-null rating values to strings, as in a raw input file."""
    return {
        name: str(value) if name in RATING_COLUMNS and value is not None else value
        for name, value in row.items()
    }


def csv_line(row: Mapping, columns: Iterable[str] = RATING_COLUMNS) -> str:
    """Format a row as a CSV line. Values must not require quoting."""
    return ",".join(str(row[name]) for name in columns)


def make_csv_text(rows: Iterable[Mapping]) -> str:
    """Format rows as CSV text with a header. Values must not require quoting."""
    return "".join(f"{line}\n" for line in [HEADER, *map(csv_line, rows)])


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an all-string DataFrame of raw ratings, with any extra columns from the first row."""
    rows = [as_text(row) for row in rows]
    columns = rows[0] if rows else RATING_COLUMNS
    schema = pa.schema([(name, pa.string()) for name in columns])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_vehicles_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of cleaned ratings."""
    return clean(make_raw_df(spark, rows))


def write_table(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to ``data_dir`` as the Parquet table ``table_name``."""
    pq.write_table(
        make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
    )


def mpg_fields(combined_mpg: float) -> dict:
    """Return city and highway MPG that yield ``combined_mpg``, in the base rating's ratio."""
    return {"cty": round(combined_mpg * 0.825, 6), "hwy": round(combined_mpg * 1.35, 6)}


def make_panel(years: tuple[int, int] = (1999, 2008)) -> list[dict]:
    """Expand ``PANEL`` into its 26 ratings."""
    return [
        make_rating(
            vehicle_class,
            manufacturer=make,
            model=model,
            drv=drv,
            displ=displ,
            year=year,
            **mpg_fields(mpg),
        )
        for make, model, vehicle_class, drv, displ, *mpg_by_year in PANEL
        for year, mpg_values in zip(years, mpg_by_year, strict=True)
        for mpg in mpg_values
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


_MAKERS = [
    *("a", "a:b", "A", " ", " NA"),
    *('say "hi", ok', "two\nlines", "back\\", "\uffee", "\U0001f697"),
]
_MODELS = ["c", "b:c", "x\r\ny", "\u00e9", "e\u0301", "m\u200b", "\t", "#1"]
_CLASSES = ["wagon", "Wagon", "roadster", "van/bus", "\u3000"]
_BAD_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "20d",
    "2,5",
    "0x14",
    "-0",
    "1e999",
    "Infinity",
    "999",
]


def _random_typed_rating(rng: random.Random, years: list[int]) -> dict:
    is_hot_key = rng.random() < 1 / 3
    city_mpg = rng.choice(
        [18, 22, 23, 5, 100, round(rng.uniform(12, 35), 1), rng.uniform(12, 35)]
    )
    row = make_rating(
        rng.choice(_CLASSES),
        manufacturer="belthorix" if is_hot_key else rng.choice(_MAKERS),
        model="hot" if is_hot_key else rng.choice(_MODELS),
        displ=rng.choice([0.5, 1.99, 2.0, 2.95, 3.0, 10.0]),
        year=rng.choice(years),
        drv=rng.choice("fr4"),
        cty=city_mpg,
        hwy=rng.choice([city_mpg, 42, min(city_mpg + 8, 100)]),
    )
    for name in TEXT_COLUMNS:
        if rng.random() < 0.08:
            row[name] = rng.choice([None, f"\x1f{row[name]}\u00a0", f"{row[name]}\n"])
    return row


def _random_raw_rating(rng: random.Random) -> dict:
    if rng.random() < 0.1:
        return as_text(
            make_rating(cty=rng.choice(["20", " 20.0", "+020", "2E+01", None]))
        )
    row = as_text(_random_typed_rating(rng, [1999, 2008]))
    row["year"] += rng.choice(["", "", "", ".5", "."])
    if rng.random() < 0.15:
        row[rng.choice(NUMBER_COLUMNS)] = rng.choice(_BAD_NUMBERS)
    if rng.random() < 0.05:
        row[rng.choice(TEXT_COLUMNS)] = rng.choice(["", "NULL", "#N/A N/A"])
    return row


def _random_published_rating(rng: random.Random) -> dict:
    row = _random_typed_rating(rng, [1980, 2005, 2006, 2007, 2008, 2010, 2030, 2031])
    if rng.random() < 0.08:
        row[rng.choice(["displ", "cty", "hwy"])] = rng.choice([None, float("nan"), 0.0])
    return row


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate four tables with many edge cases, skewed so one model has a third of the rows."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return START + timedelta(hours=rng.randrange(0, 120, 6))

    history = [
        {
            "config_id": config_id,
            **_random_published_rating(rng),
            "remarks": rng.choice([None, " NA "]),
        }
        for config_id in range(-20, 480)
    ]
    revisions = [
        {
            "revision_id": revision_id,
            "config_id": rng.choice([3, rng.randrange(400, 520)]),
            "revised_at": random_timestamp(),
            "change_kind": rng.choice(["upsert", "upsert", "Delete", "delete"]),
            **_random_published_rating(rng),
        }
        for revision_id in range(200)
    ]
    feed = [
        {
            "message_id": message_id,
            "issued_at": rng.choice([None, random_timestamp(), random_timestamp()]),
            "received_at": random_timestamp(),
            **_random_raw_rating(rng),
        }
        for message_id in range(400)
    ]
    for rows in (revisions, feed):
        rows += rng.choices(rows, k=40)
        rng.shuffle(rows)
    return {
        "ratings_raw": [_random_raw_rating(rng) for _ in range(700)],
        "rating_history": history,
        "rating_revisions": revisions,
        "rating_feed": feed,
    }


def write_edge_case_tables(data_dir: Path) -> None:
    """Write the tables from :func:`make_edge_case_tables` to ``data_dir``."""
    for table_name, rows in make_edge_case_tables().items():
        write_table(data_dir, table_name, rows)
