"""Remove near-duplicate lines using an exact set-similarity join.

1. Count words across the corpus and sort each line's words by ascending frequency.
2. Deduplicate lines with identical token sets, keeping the first occurrence.
3. Index the rest by prefix token, and find candidates in each posting list with ``set_filters``.
4. Verify the candidates against their full token sets.

One earlier match is enough to remove a line, so the first pass checks only a few candidates per
line. If a posting list is too long for one task, a line searches only its own partition of it.
Unresolved lines then probe all partitions with a growing candidate limit, until each has a match
or has exhausted its candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    length,
    size,
    struct,
)

from fuelstats.llm import arrays, set_filters
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    freeing_shuffles,
    select_keyed_texts,
    salted_join,
)
from fuelstats.llm.parcels import PARCEL_SCHEMA, pack_records, unpack_records
from fuelstats.llm.set_filters import BITMAP_WORDS, INDEX, POSTING, PROBE
from fuelstats.llm.words import Words
from fuelstats.operators.groups import Transform
from fuelstats.operators.joins import max_broadcast_keys, filter_by_keys, union_by_name
from fuelstats.operators.tally import total
from fuelstats.workspace import checkpoint

_LINE_KEY = [*TEXT_KEY, "line"]
_LINE_KEY_SCHEMA = f"{TEXT_KEY_SCHEMA}, line int"
_OTHER_LINE_KEY = [f"other_{name}" for name in _LINE_KEY]

_QUOTA_GROWTH = 256
_COUNTERS_PER_REDUCER = 2**18

# For the broadcast limit, a set counts as one key, plus one more per this many tokens.
_TOKENS_PER_KEY = 16


@dataclass(frozen=True)
class LineDedupSettings:
    """Deduplication settings. Only ``min_percent`` affects the result; the rest tune performance.

    Tokens are counted in ``counters`` hash buckets to bound the broadcast size. Collisions inflate
    token frequencies, which adds candidates but never loses a match.
    """

    min_percent: int = 80
    counters: int = 2**22
    task_postings: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")


def drop_similar_lines(
    docs: DataFrame, search: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` for
    each input row.

    Lines are split on line feeds, numbered from 0 and compared as sets of ASCII-lowercased words.
    A line is removed if its Jaccard similarity to any earlier line (by ``doc_id``, then line
    number) is at least ``min_percent``, even if that line is also removed. Lines without words are
    always kept, so an empty text has one line. Duplicate rows get the same result and do not match
    each other. Different texts that share an id are separate documents, ordered by hash.
    """
    texts = select_keyed_texts(docs)
    with freeing_shuffles(docs.sparkSession):
        token_freqs = _collect_quantized_counts(
            texts.select("text"), _hash_tokens, _log_quantize_counts, search.counters
        )
        lines = checkpoint(
            _get_distinct_lines(texts, _broadcast(docs, token_freqs), search)
        )
        matched = union_by_name(_find_similar_lines(texts, lines, search))
        retained_lines = lines.select(*_LINE_KEY).join(matched, _LINE_KEY, "left_anti")
        retained_lines = checkpoint(
            retained_lines.groupBy(*TEXT_KEY).agg(collect_list("line").alias("lines"))
        )
    return texts.join(retained_lines, TEXT_KEY, "left").mapInArrow(
        _remove_matched_lines,
        "doc_id bigint, text string, n_lines bigint, n_removed bigint, removed_lines array<int>",
    )


def _broadcast(df: DataFrame, table: np.ndarray) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(table)


def _collect_quantized_counts(
    df: DataFrame,
    extract_tokens: Callable[[Batches], Iterator[np.ndarray]],
    quantize: Callable[[np.ndarray], np.ndarray],
    counters: int,
) -> np.ndarray:
    """Count 32-bit tokens in hash buckets, collecting only the compact quantized counts."""
    count_dtype = np.dtype([("slot", "<u4"), ("count", "<i8")])
    shard_size = _COUNTERS_PER_REDUCER

    def emit_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(counters, np.int64)
        for tokens in extract_tokens(batches):
            np.add.at(counts, tokens % counters, 1)
        slots = np.flatnonzero(counts > 0)
        yield pack_records(
            np.rec.fromarrays([slots % shard_size, counts[slots]], count_dtype),
            slots // shard_size,
        )

    def merge_and_quantize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shard_size, np.int64)
        for batch in arrays.slice_batches(batches, "parcel"):
            records = unpack_records(batch["parcel"], count_dtype)
            np.add.at(counts, records["slot"], records["count"].copy())
        yield pack_records(
            quantize(counts), np.full(shard_size, batch["shard"][0].as_py())
        )

    partial_counts = df.mapInArrow(emit_partial_counts, PARCEL_SCHEMA).groupBy("shard")
    quantized = np.tile(
        quantize(np.zeros(shard_size, np.int64)), (-(-counters // shard_size), 1)
    )
    for shard, parcel in partial_counts.applyInArrow(
        merge_and_quantize, PARCEL_SCHEMA
    ).collect():
        quantized[shard] = unpack_records(pa.array([parcel]), quantized.dtype)
    return quantized.ravel()[:counters]


def _log_quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to uint8 on a log scale with six levels per doubling."""
    return np.minimum(6 * np.log2(counts + 1), 255).astype(np.uint8)


def _hash_tokens(batches: Batches) -> Iterator[np.ndarray]:
    for batch in arrays.slice_batches(batches):
        yield Words(pc.ascii_lower(batch["text"])).hashes().astype(np.uint32)


def _prefix_tokens(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        yield arrays.from_binary(batch["prefix"], np.uint32)[0]


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one row per line, with its key and ``text``, and each document's row offsets."""
    lines = pc.split_pattern(batch["text"], "\n")
    bounds = lines.offsets.to_numpy().astype(np.int64)
    line_numbers = arrays.concat_ranges(0, np.diff(bounds)).astype(np.int32)
    keys = arrays.take_rows(batch, TEXT_KEY, arrays.parent_indices(bounds))
    return (
        pa.record_batch({**keys, "line": line_numbers, "text": lines.flatten()}),
        bounds,
    )


def _get_line_indices(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Map line numbers in the ``lines`` column to row indices in the ``_split_lines`` output."""
    line_numbers, list_bounds = arrays.flatten_lists(batch["lines"])
    return bounds[arrays.parent_indices(list_bounds)] + line_numbers


def _get_distinct_lines(
    texts: DataFrame, token_freqs: Broadcast, search: LineDedupSettings
) -> DataFrame:
    """Return the key, ``size``, ``bitmap`` and ``prefix`` of the first line with each token set."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            lines, _ = _split_lines(batch)
            words = Words(pc.ascii_lower(lines["text"]))
            hashes = words.hashes()
            ranks = token_freqs.value[
                hashes.astype(np.uint32) % search.counters
            ].astype(np.uint64)
            sort_keys = ranks << 56 | hashes & 2**56 - 1
            tokens, bounds = arrays.sort_unique_lists(
                sort_keys, np.unique(words.bounds)
            )
            sizes = np.diff(bounds)
            prefix_sizes = set_filters.compute_prefix_sizes(sizes, search.min_percent)
            prefixes = tokens[arrays.concat_ranges(bounds[:-1], prefix_sizes)].astype(
                np.uint32
            )
            yield pa.record_batch(
                {
                    **{
                        name: lines[name].filter(words.counts > 0) for name in _LINE_KEY
                    },
                    "digest": arrays.sum_lists(arrays.mix64(tokens), bounds).view(
                        np.int64
                    ),
                    "checksum": arrays.sum_lists(tokens, bounds).view(np.int64),
                    "size": sizes,
                    "bitmap": arrays.row_cells(
                        set_filters.build_bitmaps(tokens, bounds)
                    ),
                    "prefix": arrays.to_binary(
                        prefixes, arrays.sizes_to_bounds(prefix_sizes)
                    ),
                }
            )

    schema = (
        f"{_LINE_KEY_SCHEMA}, digest bigint, checksum bigint, size bigint, bitmap binary, "
        "prefix binary"
    )
    first_occurrence = F.min(struct(*_LINE_KEY, "size", "bitmap", "prefix")).alias(
        "first"
    )
    signatures = texts.mapInArrow(compute_signatures, schema)
    return (
        signatures.groupBy("digest", "checksum").agg(first_occurrence).select("first.*")
    )


def _find_similar_lines(
    texts: DataFrame, lines: DataFrame, search: LineDedupSettings
) -> Iterator[DataFrame]:
    """Yield the keys of lines that match an earlier line, as one DataFrame per pass."""
    num_postings = lines.agg(total(length("prefix") / 4)).first()[0]
    shards = 1 + int(num_postings) // search.task_postings
    # Each pass scans its tables several times, so scale the partition count to the corpus size.
    num_partitions = max(shards, lines.sparkSession.sparkContext.defaultParallelism)
    lines = lines.coalesce(num_partitions)

    def materialize(df: DataFrame) -> DataFrame:
        return checkpoint(df).coalesce(num_partitions)

    def count_list_partitions(df: DataFrame, min_postings: int) -> np.ndarray:
        def to_partition_counts(counts: np.ndarray) -> np.ndarray:
            partition_counts = -(-counts // search.task_postings) * (
                counts >= min_postings
            )
            return partition_counts.astype(np.min_scalar_type(shards))

        return _collect_quantized_counts(
            df.select("prefix"), _prefix_tokens, to_partition_counts, search.counters
        )

    def build_postings(df: DataFrame, role: int, grid: Broadcast) -> DataFrame:
        return df.mapInArrow(
            partial(_emit_postings, role=role, grid=grid, shards=shards), PARCEL_SCHEMA
        )

    # Partition each posting list into a grid: index entries by column and probes by row.
    column_counts = count_list_partitions(lines, min_postings=2)
    max_candidates, grid = 1, _broadcast(
        lines, np.stack([column_counts, column_counts > 0])
    )
    parcels = build_postings(lines, PROBE | INDEX, grid)
    split_list_lines = _find_lines_in_split_lists(
        lines if column_counts.max() > 1 else lines.limit(0), grid
    )
    while True:
        candidates = materialize(
            _generate_candidates(parcels, search.min_percent, max_candidates)
        )
        pairs = candidates.filter(col("other_line").isNotNull())
        matched = materialize(
            _verify_candidates(pairs, texts, search.min_percent, materialize)
        )
        yield matched
        truncated = candidates.filter(col("other_line").isNull()).select(*_LINE_KEY)
        if max_candidates == 1:
            truncated = truncated.union(split_list_lines).distinct()
        unresolved = materialize(truncated.join(matched, _LINE_KEY, "left_anti"))
        if unresolved.isEmpty():
            return
        probes = checkpoint(filter_by_keys(lines, unresolved))
        max_candidates *= _QUOTA_GROWTH
        grid = _broadcast(
            lines,
            np.stack([column_counts, count_list_partitions(probes, min_postings=1)]),
        )
        parcels = build_postings(lines, INDEX, grid).union(
            build_postings(probes, PROBE, grid)
        )


def _emit_postings(
    batches: Batches, role: int, grid: Broadcast, shards: int
) -> Batches:
    """Emit postings, replicating probes across their grid row and index entries down their column.

    A line with both roles goes to a single cell. Posting lists with no rows or columns are skipped.
    """
    column_counts, row_counts = grid.value
    for batch in arrays.slice_batches(batches, "prefix"):
        tokens, bounds = arrays.from_binary(batch["prefix"], np.uint32)
        slots = tokens % len(row_counts)
        num_columns = column_counts[slots].astype(np.int64)
        num_rows = row_counts[slots].astype(np.int64)
        num_replicas = {PROBE: num_columns, INDEX: num_rows}.get(role, 1) * (
            num_columns * num_rows > 0
        )
        token_idx = np.repeat(np.arange(len(tokens)), num_replicas)
        replica_idx = arrays.concat_ranges(0, num_replicas)
        line_idx = arrays.parent_indices(bounds)[token_idx]

        postings = np.empty(len(token_idx), POSTING)
        for name in (*_LINE_KEY, "size"):
            postings[name] = batch[name].to_numpy()[line_idx]
        salt = (
            arrays.mix64(postings["doc_id"] * 65_537 + postings["line"]) >> 1
        ).astype(np.int64)
        column = replica_idx if role == PROBE else salt % num_columns[token_idx]
        row = replica_idx if role == INDEX else salt % num_rows[token_idx]
        bitmaps = arrays.from_binary(batch["bitmap"], np.uint64)[0].reshape(
            -1, BITMAP_WORDS
        )
        postings["list"] = tokens[token_idx] ^ arrays.mix64(row << 32 | column).astype(
            np.uint32
        )
        postings["role"] = role
        postings["rest"] = postings["size"] - (token_idx - bounds[line_idx])
        postings["bitmap"] = bitmaps[line_idx]
        yield pack_records(postings, postings["list"] % shards)


def _find_lines_in_split_lists(lines: DataFrame, grid: Broadcast) -> DataFrame:
    def filter_lines(batches: Batches) -> Batches:
        column_counts, _ = grid.value
        for batch in batches:
            tokens, bounds = arrays.from_binary(batch["prefix"], np.uint32)
            is_split = column_counts[tokens % len(column_counts)] > 1
            yield batch.select(_LINE_KEY).filter(arrays.sum_lists(is_split, bounds) > 0)

    return lines.mapInArrow(filter_lines, _LINE_KEY_SCHEMA)


def _generate_candidates(
    parcels: DataFrame, min_percent: int, max_candidates: int
) -> DataFrame:
    """Return distinct candidate pairs of line keys.

    A line with candidates beyond the limit also gets a row with null ``other_*`` columns.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        postings = unpack_records(shard["parcel"], POSTING)
        probes, candidates, truncated = set_filters.find_candidate_pairs(
            postings, min_percent, max_candidates
        )
        probes, candidates = np.append(probes, truncated), np.append(
            candidates, truncated
        )
        columns = [pa.array(postings[name][probes]) for name in _LINE_KEY]
        columns += [
            pa.array(postings[name][candidates], mask=probes == candidates)
            for name in _LINE_KEY
        ]
        return pa.table(columns, names=_LINE_KEY + _OTHER_LINE_KEY)

    schema = (
        f"{_LINE_KEY_SCHEMA}, other_doc_id bigint, other_variant int, other_line int"
    )
    return parcels.groupBy("shard").applyInArrow(find_shard_pairs, schema).distinct()


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, min_percent: int, materialize: Transform
) -> DataFrame:
    """Return the keys of lines that match a candidate by Jaccard similarity of full token sets."""

    def build_token_sets(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            lines, bounds = _split_lines(batch)
            lines = lines.take(_get_line_indices(batch, bounds))
            words = Words(pc.ascii_lower(lines["text"]))
            token_sets = arrays.sort_unique_lists(
                words.hashes().view(np.int64), words.bounds
            )
            yield lines.select(_LINE_KEY).append_column(
                "tokens", arrays.to_list_array(*token_sets)
            )

    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_OTHER_LINE_KEY))
    lines_by_text = materialize(
        line_keys.groupBy(*TEXT_KEY).agg(collect_set("line").alias("lines"))
    )
    candidate_texts = filter_by_keys(texts, lines_by_text.select("doc_id")).join(
        lines_by_text, TEXT_KEY
    )
    schema = f"{_LINE_KEY_SCHEMA}, tokens array<bigint>"
    token_sets = materialize(candidate_texts.mapInArrow(build_token_sets, schema))
    overlap = size(array_intersect("tokens", "others")).cast("bigint")
    return (
        _with_token_sets(pairs, token_sets)
        .filter(
            100 * overlap >= min_percent * (size("tokens") + size("others") - overlap)
        )
        .select(*_LINE_KEY)
        .distinct()
    )


def _with_token_sets(pairs: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Join each pair to the token sets of its line (``tokens``) and its candidate (``others``)."""
    candidate_sets = token_sets.toDF(*_OTHER_LINE_KEY, "others")
    (size_in_keys,) = token_sets.agg(
        total(1 + size("tokens") / _TOKENS_PER_KEY)
    ).first()
    if size_in_keys <= max_broadcast_keys(token_sets.sparkSession):
        return pairs.join(broadcast(candidate_sets), _OTHER_LINE_KEY).join(
            broadcast(token_sets), _LINE_KEY
        )
    return salted_join(pairs, candidate_sets, _OTHER_LINE_KEY).join(
        token_sets, _LINE_KEY
    )


def _remove_matched_lines(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        lines, bounds = _split_lines(batch)
        has_words = pc.not_equal(pc.ascii_ltrim_whitespace(lines["text"]), "")
        is_removed = has_words.to_numpy(zero_copy_only=False, writable=True)
        is_removed[_get_line_indices(batch, bounds)] = False
        removed_bounds = arrays.sizes_to_bounds(arrays.sum_lists(is_removed, bounds))
        retained_lines = arrays.to_list_array(
            lines["text"].filter(~is_removed), bounds - removed_bounds
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(retained_lines, "\n"),
                "n_lines": np.diff(bounds),
                "n_removed": np.diff(removed_bounds),
                "removed_lines": arrays.to_list_array(
                    lines["line"].filter(is_removed), removed_bounds
                ),
            }
        )
