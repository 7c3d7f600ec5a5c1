"""Test the pipeline end to end on sample documents with injected duplicates and spam."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fuelstats.llm import queries
from fuelstats.workspace import checkpoint
from tests.llm.corpus import read_table_rows, split_words

ORIGINAL, EXACT, NEAR, QUOTING, ALSO_QUOTING, CLEAN, JUNK, EMPTY = range(1_000, 1_008)


def write_data_folder(data_dir, sample_dir, rows):
    schema = pq.read_schema(Path(sample_dir, "documents.parquet"))
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    shutil.copy(Path(sample_dir, "labels.parquet"), data_dir)
    return str(data_dir)


@pytest.fixture
def planted(sample_dir):
    """Return synthetic texts using words from the high-quality, non-toxic sample documents."""
    labels = read_table_rows(sample_dir, "labels")
    clean_doc_ids = {
        row["doc_id"] for row in labels if row["quality"] and not row["toxic"]
    }
    word_pool = split_words(
        " ".join(
            r["text"]
            for r in read_table_rows(sample_dir)
            if r["doc_id"] in clean_doc_ids
        )
    )
    rng = random.Random(20)
    original, passage, *unique_texts = (
        " ".join(rng.choices(word_pool, k=k)) for k in (400, 60, 200, 200, 200)
    )
    return {
        ORIGINAL: original + " \n",
        EXACT: original,
        NEAR: original + " one more sentence.",
        QUOTING: f"{unique_texts[0]}\n{passage}",
        ALSO_QUOTING: f"{passage}\n{unique_texts[1]}",
        CLEAN: unique_texts[2],
        JUNK: "BUY!! NOW!! $$$ " * 80,
        EMPTY: None,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path, sample_dir):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, sample_dir, [])).count()
        == 0
    )
