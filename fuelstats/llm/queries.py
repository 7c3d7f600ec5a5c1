"""Run the corpus operators with production settings on the full tables in a data directory.

The directory contains ``documents``, their ``labels`` and raw web ``pages``. Tokenizer files are
read from the directory passed in, falling back to ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fuelstats.llm import (
    capture_index,
    exact,
    katz,
    lines,
    minhash,
    packing,
    quality,
    sentence_pieces,
    substrings,
    warc,
)
from fuelstats.llm.frames import scratch_folder
from fuelstats.llm.words import SPACE_PATTERN
from fuelstats.workspace import checkpoint

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_site_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns, since documents have no URL."""
    return col("source"), col("lang")
