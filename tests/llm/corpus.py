"""Helpers for small test corpora. All text is synthetic, including corrupt and abusive samples."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fuelstats.sources.literal import literal_table
from tests.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "lone",
    "  Padded\tand\r\nbroken \n\n lines\n",
    "no break spaces\x1care \u0085 inside words",
    "ÉCOLE école Straße 漢字かな 🙂 nul\x00byte",
    "x" * 5_000,
    "again " * 120,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "digest count line kept score length spans row variant _salt a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return words


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with a null-ID row and conflicting columns."""
    docs = literal_table(spark, [*rows, (None, "no id")], "doc_id bigint, text string")
    return docs.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assign_doc_ids(texts: list[str | None]) -> list[tuple]:
    """Pair each text with a unique random ID. IDs are sparse, unordered and may be negative."""
    ids = random.Random(len(texts)).sample(range(-(2**60), 2**60), len(texts))
    return list(zip(ids, texts, strict=True))


def read_table_rows(data_dir: str | Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str | Path) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return collect_rows(pa.table(connection.sql(statement)))
