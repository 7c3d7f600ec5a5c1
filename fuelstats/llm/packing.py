"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. ``patterns`` turns it into a packing
plan with numbered slots for each length, and the n-th piece of a length is assigned the n-th slot.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import get_shuffle_partitions, select_texts
from fuelstats.llm.patterns import Pattern, plan_packing
from fuelstats.llm.word_cache import (
    ENCODING_BYTES,
    WordCache,
    encode_whole,
    set_thread_count,
)
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

DEFAULT_CAPACITY = 2048

# The checksum is a tie-breaker for pieces of different texts that share an id.
_PIECE_KEY = ("doc_id", "piece", "start", "ids_crc32")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if ``with_ids`` is set, ``ids``.

    Each document is encoded with the ``tokenizers`` file and ``eos_id`` is appended, so an empty
    text yields one token. Only documents longer than ``capacity`` are split, and only their first
    piece may be shorter than that. The checksum is computed over little-endian 32-bit token ids.
    Duplicate rows each produce their own pieces.
    """
    spark = docs.sparkSession
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_and_split(batches: Batches) -> Batches:
        set_thread_count(num_threads)
        # Python workers reuse broadcast values across tasks, so the encoder's cache persists too.
        if "encode" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encode"] = _build_encoder(
                tokenizer_broadcast.value["definition"]
            )
        encode = tokenizer_broadcast.value["encode"]
        for batch in arrays.slice_batches(batches, size=ENCODING_BYTES):
            pieces = _build_piece_batch(
                batch["doc_id"], encode(batch["text"]), capacity, eos_id
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return select_texts(docs).mapInArrow(
        encode_and_split, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each ``split_into_pieces`` row a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The result is
    deterministic regardless of row order or task retries.
    """
    pieces = checkpoint(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().take(capacity + 1):
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be packed into {capacity} tokens"
            )
        histogram[length] = count
    slots = literal_table(
        pieces.sparkSession,
        _assign_slots(plan_packing(histogram)),
        "length bigint, first bigint, last bigint, sequence bigint, at bigint, each bigint",
    )
    slot_index = col("position") - col("first")
    return (
        _with_positions(pieces)
        .join(broadcast(slots), "length")
        .filter(col("position").between(col("first"), col("last")))
        .select(
            *pieces.columns,
            (col("sequence") + call_function("div", slot_index, col("each"))).alias(
                "sequence_id"
            ),
            (col("at") + slot_index % col("each") * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``sequence_id``, token ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _with_positions(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 1, salting the window to handle skewed lengths."""
    salt = pmod(
        xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces.sparkSession))
    )
    salted = pieces.withColumn("salt", salt)
    partition_cols = ["length", "salt"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, preceding_count.alias("earlier"))
    )
    order_cols = [name for name in pieces.columns if name in _PIECE_KEY]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return salted.join(offsets, partition_cols).withColumn(
        "position", col("earlier") + row_number
    )


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_at_spaces(json.loads(tokenizer_json)):
        return WordCache(tokenizer).encode
    return partial(encode_whole, tokenizer)


def _splits_at_spaces(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, where no token spans two words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    spans_words = (
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    return (
        expected.items() <= pre_tokenizer.items()
        and not config["normalizer"]
        and not any(spans_words)
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, bounds = arrays.flatten_lists(encoded)
    ids = np.insert(ids, bounds[1:], eos_id).astype("<i4", copy=False)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = arrays.parent_indices(arrays.sizes_to_bounds(piece_counts))
    piece_indices = arrays.concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    piece_bounds = arrays.sizes_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_bounds[1:-1])
            ],
            "ids": arrays.to_list_array(ids, piece_bounds),
        }
    )


def _assign_slots(plan: Counter[Pattern]) -> list[tuple[int, ...]]:
    """Map each length in each pattern to a range of pieces and their starting sequence and offset.

    A plan has only a few patterns per possible length, regardless of corpus size.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_position = assigned_counts[length] + 1
            assigned_counts[length] += repeats * per_sequence
            slots.append(
                (
                    length,
                    first_position,
                    assigned_counts[length],
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            offset += length * per_sequence
        sequence_id += repeats
    return slots
