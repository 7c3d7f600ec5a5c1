"""Remove duplicate substrings from a corpus using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken 2003) selects an anchor from each window of
   ``min_words`` words: the n-gram of ``anchor_words`` words with the minimum hash. Identical
   windows select the same anchor and adjacent windows usually share one, so only about one
   position in thirteen is shuffled.
2. Anchors are joined across the corpus. Those that occur more than once become seeds.
3. All occurrences of a seed are extended left and right together, rather than pairwise. An
   occurrence matches if it agrees with another over a total of ``min_words`` words.
4. Matches within a document are merged into maximal repeated spans, which are removed.

Hot seeds, which have too many occurrences for one task, are instead extended before the shuffle to
each full window that selected them. Identical windows are counted map-side and the counts summed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    freeing_shuffles,
    select_keyed_texts,
)
from fuelstats.llm.words import Words, hash_word_windows
from fuelstats.operators.joins import join_lookup, union_by_name
from fuelstats.workspace import checkpoint, staged

_SPAN_SCHEMA = "start bigint, end bigint"
_RESULT_SCHEMA = f"text string, n_words bigint, n_removed bigint, repeats array<struct<{_SPAN_SCHEMA}>>"

# In highly repetitive text every word is a seed, so adding flanks multiplies the size of a slice.
_FLANKING_BYTES = arrays.SLICE_BYTES // 8


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Deduplication settings. Only ``min_words`` affects the result; the rest tune performance."""

    min_words: int = 35
    anchor_words: int = 10
    max_task_occurrences: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """The number of words by which an anchor must be extended to count as a repeat."""
        return self.min_words - self.anchor_words


def remove_repeated_spans(
    docs: DataFrame, search: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove repeated spans from each row's text.

    Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``repeats``, which
    lists the removed spans as word positions from ``start`` (inclusive) to ``end`` (exclusive).

    A word is removed if it is part of ``min_words`` consecutive words that also occur elsewhere, in
    the same document or another. All occurrences are removed, so no copy of a duplicate row keeps
    them. The remaining segments are joined with newlines. Text without repeats, such as empty or
    short text, is returned unchanged. Different texts with the same id are separate documents.
    """
    return _deduplicate_texts(select_keyed_texts(docs), search).drop("variant")


def deduplicate_substrings(
    docs: DataFrame, search: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Deduplicate like ``remove_repeated_spans``, keeping all columns and dropping emptied rows."""
    row = struct("*").withField("text", lit("")).alias("row")
    deduped_df = _deduplicate_texts(select_keyed_texts(docs, row), search)
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return retained_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _deduplicate_texts(df: DataFrame, search: SubstringDedupSettings) -> DataFrame:
    """Deduplicate keyed texts, passing other columns through to avoid shuffling the output text."""
    # Keep the column order of ``df`` so that, with no extra columns, all joins reuse one shuffle.
    texts = df.select("doc_id", "text", "variant")
    seeds = _find_seeds(texts, search)
    span = struct("start", "end").alias("spans")
    unique_start = col("start").alias("singles")
    match_info_df = union_by_name(
        [
            _find_seed_matches(texts, seeds, search).select(*TEXT_KEY, span),
            _find_unique_windows(texts, seeds, search).select(*TEXT_KEY, unique_start),
            seeds.filter(size("crowded") > 0).select(*TEXT_KEY, "crowded"),
        ]
    )
    list_aggs = (collect_list(name).alias(name) for name in ("spans", "singles"))
    hot_seeds = flatten(collect_list("crowded")).alias("seeds")
    match_info_df = match_info_df.groupBy(*TEXT_KEY).agg(*list_aggs, hot_seeds)
    passthrough_schema = df.drop("text").schema
    return df.join(match_info_df, TEXT_KEY, "left").mapInArrow(
        partial(_remove_spans, search=search, carried=passthrough_schema.names),
        StructType([*passthrough_schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _find_seeds(texts: DataFrame, search: SubstringDedupSettings) -> DataFrame:
    """Collect each document's repeated anchors into ``ordinary`` and ``crowded`` (hot) lists."""
    winnowed_df = texts.mapInArrow(
        partial(_winnow, search=search),
        f"anchor bigint, {TEXT_KEY_SCHEMA}, at bigint, before bigint, after bigint",
    )
    seed = struct("at", "before", "after")
    is_hot = col("count") > search.max_task_occurrences
    with freeing_shuffles(texts.sparkSession), staged(winnowed_df) as anchors:
        repeated_anchors = anchors.groupBy("anchor").count().filter(col("count") > 1)
        return checkpoint(
            join_lookup(anchors, repeated_anchors, ["anchor"], weight="count")
            .groupBy(*TEXT_KEY)
            .agg(
                collect_set(when(~is_hot, seed)).alias("ordinary"),
                collect_set(when(is_hot, seed)).alias("crowded"),
            )
        )


def _with_seeds(texts: DataFrame, seeds: DataFrame, seed_col: str) -> DataFrame:
    selected_seeds = seeds.filter(size(seed_col) > 0).select(
        *TEXT_KEY, col(seed_col).alias("seeds")
    )
    return texts.join(selected_seeds, TEXT_KEY)


def _find_seed_matches(
    texts: DataFrame, seeds: DataFrame, search: SubstringDedupSettings
) -> DataFrame:
    """Find matches around ordinary seeds, co-locating each seed's occurrences in one partition."""
    flanks_df = _with_seeds(texts, seeds, "ordinary").mapInArrow(
        partial(_add_seed_flanks, search=search),
        f"anchor bigint, {TEXT_KEY_SCHEMA}, at bigint, left binary, right binary",
    )
    return (
        flanks_df.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_extend_seeds, search=search), f"{TEXT_KEY_SCHEMA}, {_SPAN_SCHEMA}"
        )
    )


def _find_unique_windows(
    texts: DataFrame, seeds: DataFrame, search: SubstringDedupSettings
) -> DataFrame:
    """Find the hot-seed windows that occur only once. All other hot-seed windows are matches."""
    windows = _with_seeds(texts, seeds, "crowded").mapInArrow(
        partial(_count_windows, search=search),
        f"anchor bigint, window bigint, n bigint, {TEXT_KEY_SCHEMA}, start bigint",
    )
    return (
        windows.groupBy("anchor", "window")
        .agg(
            F.sum("n").alias("n"),
            *(F.min(name).alias(name) for name in (*TEXT_KEY, "start")),
        )
        .filter(col("n") == 1)
    )


def _winnow(batches: Batches, search: SubstringDedupSettings) -> Batches:
    """Yield each anchor with the number of words its windows cover ``before`` and ``after`` it."""
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"])
        window_counts = np.maximum(words.counts - search.min_words + 1, 0)
        windows = arrays.concat_ranges(words.bounds[:-1], window_counts)
        anchors = hash_word_windows(words.hashes(), search.anchor_words)
        selected = _sliding_argmin(anchors, search.reach + 1)[windows]
        runs = arrays.find_run_bounds(selected)
        positions = selected[runs[:-1]]
        first = windows[runs[:-1]]
        last = windows[runs[1:] - 1]
        row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[positions].view(np.int64),
                **arrays.take_rows(batch, TEXT_KEY, row_indices),
                "at": positions - words.bounds[row_indices],
                "before": positions - first,
                "after": last + search.reach - positions,
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 hash bits, taking the leftmost tie."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _flatten_struct_lists(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    sizes = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in batch[column].flatten().flatten()]
    return [arrays.parent_indices(arrays.sizes_to_bounds(sizes)), *fields]


def _add_seed_flanks(batches: Batches, search: SubstringDedupSettings) -> Batches:
    """Yield each seed with 32-bit hashes of its left and right flanking words, nearest first."""
    for batch in arrays.slice_batches(batches, size=_FLANKING_BYTES):
        words = Words(batch["text"])
        hashes = words.hashes()
        hashes32 = hashes.astype(np.uint32)
        row_indices, doc_positions, before, after = _flatten_struct_lists(
            batch, "seeds"
        )
        positions = words.bounds[row_indices] + doc_positions
        left = hashes32[-arrays.concat_ranges(1 - positions, before)]
        right = hashes32[arrays.concat_ranges(positions + search.anchor_words, after)]
        yield pa.record_batch(
            {
                "anchor": hash_word_windows(hashes, search.anchor_words)[
                    positions
                ].view(np.int64),
                **arrays.take_rows(batch, TEXT_KEY, row_indices),
                "at": doc_positions,
                "left": arrays.to_binary(left, arrays.sizes_to_bounds(before)),
                "right": arrays.to_binary(right, arrays.sizes_to_bounds(after)),
            }
        )


def _extend_seeds(batches: Batches, search: SubstringDedupSettings) -> Batches:
    """Extend each seed occurrence to the longest span covered by ``min_words``-word matches."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        anchors = batch["anchor"].to_numpy().view(np.uint64)
        left_hashes, left_sizes = _group_by_flank_prefix(
            anchors, batch["left"], search.reach
        )
        right_hashes, right_sizes = _group_by_flank_prefix(
            ~anchors, batch["right"], search.reach
        )
        max_left, max_right = np.full((2, batch.num_rows), -1)
        for left in range(search.reach + 1):
            right = search.reach - left
            eligible = np.flatnonzero((left_sizes >= left) & (right_sizes >= right))
            span_hashes = (
                arrays.mix64(left_hashes[left, eligible])
                + right_hashes[right, eligible]
            )
            _, group_ids, counts = np.unique(
                span_hashes, return_inverse=True, return_counts=True
            )
            matched = eligible[counts[group_ids] > 1]
            max_left[matched] = left
            max_right[matched] = np.maximum(max_right[matched], right)
        positions = batch["at"].to_numpy()
        spans = {
            "start": positions - max_left,
            "end": positions + search.anchor_words + max_right,
        }
        keys = {name: batch[name] for name in TEXT_KEY}
        yield pa.record_batch(keys | spans).filter(max_left >= 0)


def _group_by_flank_prefix(
    anchors: np.ndarray, flanks: pa.Array, extension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flanks' prefix hashes and lengths.

    Occurrences of an anchor have equal hashes in row ``n`` if their first ``n`` flank words match.
    """
    word_hashes, bounds = arrays.from_binary(flanks, np.uint32)
    sizes = np.diff(bounds)
    prefix_hashes = np.zeros((extension + 1, len(anchors)), np.uint64)
    prefix_hashes[0] = anchors
    prefix_hashes[arrays.concat_ranges(1, sizes), arrays.parent_indices(bounds)] = (
        word_hashes
    )
    for step in range(extension):
        prefix_hashes[step + 1] = arrays.mix64(
            prefix_hashes[step] + prefix_hashes[step + 1]
        )
    return prefix_hashes, sizes


def _locate_seed_windows(
    batch: pa.RecordBatch, words: Words, extension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and seed positions in ``words`` of each window that selected a seed."""
    row_indices, doc_positions, before, after = _flatten_struct_lists(batch, "seeds")
    positions = words.bounds[row_indices] + doc_positions
    counts = before + after - extension + 1
    return arrays.concat_ranges(positions - before, counts), np.repeat(
        positions, counts
    )


def _count_windows(batches: Batches, search: SubstringDedupSettings) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes()
        starts, seeds = _locate_seed_windows(batch, words, search.reach)
        windows = hash_word_windows(hashes, search.min_words)[starts].view(np.int64)
        windows, first_indices, counts = np.unique(
            windows, return_index=True, return_counts=True
        )
        starts = starts[first_indices]
        seeds = seeds[first_indices]
        row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        yield pa.record_batch(
            {
                "anchor": hash_word_windows(hashes, search.anchor_words)[seeds].view(
                    np.int64
                ),
                "window": windows,
                "n": counts,
                **arrays.take_rows(batch, TEXT_KEY, row_indices),
                "start": starts - words.bounds[row_indices],
            }
        )


def _remove_spans(
    batches: Batches, search: SubstringDedupSettings, carried: list[str]
) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"])
        unique_starts, unique_bounds = arrays.flatten_lists(batch["singles"])
        unique_starts = (
            unique_starts + words.bounds[arrays.parent_indices(unique_bounds)]
        )
        repeat_starts = np.setdiff1d(
            _locate_seed_windows(batch, words, search.reach)[0], unique_starts, True
        )
        row_indices, starts, ends = _flatten_struct_lists(batch, "spans")
        starts = np.append(words.bounds[row_indices] + starts, repeat_starts)
        ends = np.append(
            words.bounds[row_indices] + ends, repeat_starts + search.min_words
        )
        start_counts, end_counts = (
            np.bincount(pos, minlength=words.bounds[-1] + 1) for pos in (starts, ends)
        )
        is_repeated = np.cumsum(start_counts - end_counts)[:-1] > 0

        row_indices = arrays.parent_indices(words.bounds)
        runs = arrays.find_run_bounds(row_indices, is_repeated)
        n_removed = arrays.sum_lists(is_repeated, words.bounds)
        retained, repeats = [[] for _ in n_removed], [[] for _ in n_removed]
        for start, end, row in zip(
            runs[:-1], runs[1:], row_indices[runs[:-1]], strict=True
        ):
            if is_repeated[start]:
                repeats[row].append(
                    (start - words.bounds[row], end - words.bounds[row])
                )
            elif n_removed[row]:
                retained[row].append(
                    words.data[words.starts[start] : words.ends[end - 1]]
                )
        deduped_texts = pa.array([b"\n".join(segments) for segments in retained]).view(
            pa.string()
        )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        yield pa.record_batch(
            {
                **{name: batch[name] for name in carried},
                "text": pc.if_else(n_removed > 0, deduped_texts, batch["text"]),
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": pa.array(repeats, pa.list_(span_type)),
            }
        )
