"""Exact deduplication that avoids skew by not shuffling the most frequent duplicates.

Misra-Gries summaries (Misra and Gries 1982) identify candidate heavy-hitter digests. A second pass
counts them exactly and selects the record to keep for each. The result is broadcast so that their
duplicates are resolved map-side, leaving only a small share of rows per digest to shuffle.
"""

import string
from collections import Counter
from functools import partial, reduce
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)

from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import select_texts
from fuelstats.workspace import checkpoint

DEFAULT_COUNTERS = 10_000


def mark_duplicates(docs: DataFrame, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. Each group keeps its longest original text, breaking ties by smallest id.
    Identical rows are treated like other duplicates: all are counted, and at most one is kept.

    At most ``counters`` digests are broadcast, and no shuffled digest accounts for more than
    ``1 / (counters + 1)`` of the rows. The result does not depend on ``counters``.
    """
    df = checkpoint(_with_digest(docs))
    df = _join_heavy_hitters(df, find_heavy_hitters(df, counters))
    is_known_duplicate = col("beaten")
    known_duplicates_df = df.filter(is_known_duplicate).withColumn("kept", lit(False))

    rank_window = Window.partitionBy("digest").orderBy("precedence")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.filter(~is_known_duplicate).withColumns(
        {
            "winner": first("precedence").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    return known_duplicates_df.unionByName(ranked_df).select(
        "doc_id", col("winner.doc_id").alias("keep_id"), "group_size", "kept", "digest"
    )


def drop_duplicates(docs: DataFrame, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all their columns.

    Duplicates of heavy hitters are dropped map-side, so their texts are never shuffled. The
    remaining rows are shuffled once, by digest.
    """
    heavy_hitters = find_heavy_hitters(checkpoint(_with_digest(docs)), counters)
    df = _join_heavy_hitters(
        _with_digest(docs, struct("*").alias("row")), heavy_hitters
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("precedence"))
    # Without the explicit repartition, Spark would sort the texts before and after the shuffle.
    candidates = df.filter(~col("beaten")).repartition("digest")
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, counters: int) -> DataFrame:
    """Return ``group_size`` and ``winner`` for digests in over ``1 / (counters + 1)`` of the rows.

    Each partition's summary undercounts a digest by at most that fraction of the counts it has
    discarded. A heavy hitter therefore also exceeds that fraction of the merged counters, and is
    among the ``counters`` largest sums.
    """
    summaries = df.select("digest").mapInArrow(
        partial(_misra_gries, counters=counters), "digest binary, at_least bigint"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(desc("at_least"), "digest")
        .limit(counters)
    )
    return (
        df.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("precedence").alias("winner"))
        .filter(col("group_size") > max(1, df.count() // (counters + 1)))
    )


def _with_digest(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, the text ``digest`` and ``precedence`` (lowest is kept)."""
    # Literal replacements operate on bytes, whereas a regex would decode and re-encode each text.
    normalized_text = reduce(replace, map(lit, string.whitespace), col("text"))
    digest = unhex(sha2(normalized_text, 256))
    precedence = struct((-length("text")).alias("shortness"), "doc_id")
    df = select_texts(docs, *extra_cols).withColumns(
        {"digest": digest, "precedence": precedence}
    )
    return df.drop("text")


def _join_heavy_hitters(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Broadcast join the heavy hitters and flag rows outranked by ``winner`` as ``beaten``."""
    df = df.join(broadcast(checkpoint(heavy_hitters)), "digest", "left")
    return df.withColumn(
        "beaten", col("precedence") != coalesce("winner", "precedence")
    )


def _misra_gries(batches: Batches, counters: int) -> Batches:
    summary = Counter()
    for batch in batches:
        summary.update(batch["digest"].to_pylist())
        if len(summary) > counters:
            decrement = nlargest(counters + 1, summary.values())[-1]
            summary -= dict.fromkeys(summary, decrement)
    if summary:
        yield pa.record_batch(
            {"digest": list(summary), "at_least": list(summary.values())}
        )
