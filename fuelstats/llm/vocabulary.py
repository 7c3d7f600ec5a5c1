"""Compute exact word counts for a corpus and encode texts as word frequency ranks.

The vocabulary size is unbounded. The most frequent words are broadcast and the remaining words are
looked up with a join, which therefore has no hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.words import Words
from fuelstats.operators.ordering import with_row_number

# Sentinel hash that marks the end of a text.
END_TOKEN = 0

# Number of tokens a task buffers before emitting partial counts to Spark.
_TOKENS_PER_BATCH = 4_000_000


def count_words(texts: DataFrame) -> DataFrame:
    """Return each token's hash (``word``), ``count`` and ``id``, where id 0 is the most frequent.

    A text's tokens are its ASCII-lowercased words followed by ``END_TOKEN``.
    """

    def count_tokens(batches: Batches) -> Batches:
        tokens = (
            _tokenize(batch["text"])[0] for batch in arrays.slice_batches(batches)
        )
        for token_batch in _coalesce_arrays(tokens, _TOKENS_PER_BATCH):
            words, counts = np.unique(token_batch, return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts_df = texts.select("text").mapInArrow(
        count_tokens, "word bigint, count bigint"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    ranked_df = with_row_number(counts_df, [desc("count"), "word"])
    return ranked_df.select("word", "count", (col("position") - 1).alias("id"))


def id_type(unknown_id: int) -> np.dtype:
    """Return an integer dtype wide enough for ids up to and including ``unknown_id``."""
    return np.dtype("<i4" if unknown_id < 2**31 else "<i8")


def encode(
    texts: DataFrame, vocabulary: DataFrame, unknown_id: int, broadcast_limit: int
) -> DataFrame:
    """Return each text's ``doc_id`` and token ``ids``, packed as binary ``id_type`` values."""
    top_words = (
        vocabulary.where(col("id") < broadcast_limit).select("id", "word").toArrow()
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        top_words.sort_by("id")["word"].to_numpy()
    )

    def lookup_frequent_words(batches: Batches) -> Iterator[tuple]:
        index = pd.Index(broadcast_vocab.value)
        for batch in arrays.slice_batches(batches):
            tokens, bounds = _tokenize(batch["text"])
            yield batch, tokens, bounds, index.get_indexer(tokens)

    def extract_rare_words(batches: Batches) -> Batches:
        for batch, tokens, bounds, ids in lookup_frequent_words(batches):
            misses = np.flatnonzero(ids < 0)
            words, bounds = arrays.sort_unique_lists(
                tokens[misses], np.searchsorted(misses, bounds)
            )
            doc_ids = batch["doc_id"].take(arrays.parent_indices(bounds))
            yield pa.record_batch({"doc_id": doc_ids, "word": words})

    def encode_batches(batches: Batches) -> Batches:
        for batch, tokens, bounds, ids in lookup_frequent_words(batches):
            rare_words, rare_ids = batch["others"].flatten().flatten()
            indices = pc.index_in(tokens[ids < 0], value_set=rare_words)
            ids[ids < 0] = rare_ids.take(indices).fill_null(unknown_id)
            packed_ids = arrays.to_binary(ids.astype(id_type(unknown_id)), bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    rare_words_df = (
        texts.mapInArrow(extract_rare_words, "doc_id bigint, word bigint")
        .join(vocabulary.where(col("id") >= broadcast_limit), "word")
        .groupBy("doc_id")
        .agg(collect_list(struct("word", "id")).alias("others"))
    )
    return texts.join(rare_words_df, "doc_id", "left").mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN)
    return tokens, arrays.sizes_to_bounds(words.counts + 1)


def _coalesce_arrays(
    chunks: Iterator[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= target_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
