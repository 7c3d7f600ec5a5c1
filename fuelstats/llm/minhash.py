"""Near-duplicate detection with b-bit MinHash (Li and König 2010).

Documents with identical shingle sets are deduplicated first. The rest are assigned to LSH buckets
by banding their MinHash values, and the lowest bits of each value are packed into a signature.
A popcount over two signatures estimates their Jaccard similarity; candidate pairs that pass this
filter are verified against their full shingle sets.

Buckets are never expanded into all pairs. Each member is first compared with the bucket's leader
(its minimum id), which links almost all near duplicates. If a bucket still spans several connected
components, members outside the largest one are compared with all others in bounded-size tiles,
and each tile emits only the edges that merge two components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.components import connected_components
from fuelstats.llm.frames import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    freeing_shuffles,
    select_keyed_rows,
    select_keyed_texts,
    salted_join,
)
from fuelstats.llm.words import Words, hash_shingles
from fuelstats.operators.joins import join_lookup, filter_by_keys
from fuelstats.workspace import checkpoint

# Prune a pair only if its estimate is more than this many standard errors below the threshold.
_ESTIMATE_ERRORS = 5.5

# Number of shingles hashed with all hash functions at once, sized to fit in the CPU cache.
_HASHING_BLOCK = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair with 80 percent similarity shares no bucket with probability
    below one in two million. ``tile_shingles`` limits the shingle volume that one task compares
    and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6
    bits: int = 2
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.functions) < 1
        ):
            raise ValueError(
                "min_percent must lie in 1 to 100, and all sizes be positive"
            )

    @property
    def functions(self) -> int:
        """The number of hash functions, and therefore of MinHash values per document."""
        return self.bands * self.band_rows

    @property
    def lowest_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of each packed MinHash value."""
        return -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)

    def estimate(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Estimate Jaccard similarity from the mismatch count, correcting for random collisions."""
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.functions - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The lower confidence bound on the estimate for a pair at the similarity threshold."""
        mismatch_prob = (1 - self.min_percent / 100) * (1 - 0.5**self.bits)
        std_error = math.sqrt(self.functions * mismatch_prob * (1 - mismatch_prob))
        return self.estimate(
            self.functions * mismatch_prob + _ESTIMATE_ERRORS * std_error + 1
        )

    def is_similar(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def mark_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is represented by its set of word shingles after ASCII lowercasing; a text
    shorter than the shingle size is a single shingle. Documents are linked if their Jaccard
    similarity is at least ``min_percent``, and the minimum id in each connected component is kept.
    Texts without words are never linked. Duplicate rows get the same result. Each shingle set is
    represented by the minimum id that has it; different sets with the same representative id
    belong to one component and are kept or dropped together.
    """
    return _group_near_duplicates(select_keyed_texts(docs), settings).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by ``mark_near_duplicates``, deduplicated and with all columns."""
    kept = _group_near_duplicates(select_keyed_texts(docs), settings).filter("kept")
    rows = select_keyed_rows(docs).join(kept, TEXT_KEY, "left_semi")
    return rows.dropDuplicates(TEXT_KEY).select("row.*")


def compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute ``n_shingles``, the set ``digest``, ``buckets`` and ``signature`` per keyed text."""

    def sketch_batches(batches: Batches) -> Batches:
        for keys, shingles, bounds in _iter_shingle_sets(batches, settings):
            minhashes = _compute_minhashes(shingles, bounds, settings.functions)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    **keys,
                    "n_shingles": np.diff(bounds),
                    "digest": digests,
                    "buckets": arrays.matrix_to_list_array(
                        _compute_lsh_buckets(minhashes, settings).view(np.int64)
                    ),
                    "signature": arrays.matrix_to_list_array(
                        _pack_signatures(minhashes, settings.bits).view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"{TEXT_KEY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>, "
        "signature array<bigint>",
    )


def estimate_similarity(
    left: Column, right: Column, settings: MinHashSettings
) -> Column:
    """Return the collision-corrected Jaccard estimate for two packed signatures."""

    def count_mismatches(a: Column, b: Column) -> Column:
        mismatch_bits = xor_bits = a.bitwiseXOR(b)
        for shift in range(1, settings.bits):
            mismatch_bits = mismatch_bits.bitwiseOR(shiftrightunsigned(xor_bits, shift))
        return bit_count(mismatch_bits.bitwiseAND(lit(settings.lowest_bits)))

    return settings.estimate(
        aggregate(zip_with(left, right, count_mismatches), lit(0), try_add)
    )


def _group_near_duplicates(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the ``mark_near_duplicates`` result with each text's full key."""
    with freeing_shuffles(texts.sparkSession):
        sketches = checkpoint(compute_sketches(texts, settings))
        originals = sketches.filter(col("n_shingles") > 0).groupBy("digest")
        originals = originals.agg(
            F.min("doc_id").alias("original"), count("*").alias("copies")
        )
        rows = sketches.select(*TEXT_KEY, "n_shingles", "digest")
        rows = checkpoint(
            join_lookup(rows, originals, ["digest"], weight="copies", how="left")
        )
        original_sketches = sketches.join(
            rows.filter("doc_id = original"), TEXT_KEY, "left_semi"
        )
        components = _find_components(
            texts, checkpoint(original_sketches.dropDuplicates(TEXT_KEY)), settings
        )
        digest_components = originals.join(
            components.toDF("original", "component_id"), "original"
        )
        rows = join_lookup(
            rows.drop("copies"),
            digest_components.drop("original"),
            ["digest"],
            weight="copies",
            how="left",
        )
    component_id = coalesce("component_id", "original", "doc_id")
    return rows.select(
        *TEXT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find connected components among documents with distinct shingle sets."""
    banded = sketches.select(
        *TEXT_KEY, "n_shingles", explode("buckets").alias("bucket")
    )
    # Different bands often group the same documents, so deduplicate buckets by membership.
    candidate_buckets = (
        banded.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("doc_id").alias("leader"),
            bit_xor(xxhash64(*TEXT_KEY)).alias("membership"),
        )
        .filter(col("size") > 1)
        .groupBy("leader", "size", "membership")
        .agg(F.min("bucket").alias("bucket"))
        .drop("membership")
    )
    members = checkpoint(
        join_lookup(
            banded.drop("variant"), candidate_buckets, ["bucket"], weight="size"
        )
    )
    candidate_ids = checkpoint(members.select("doc_id").distinct())
    shingle_sets = _build_shingle_sets(filter_by_keys(texts, candidate_ids), settings)
    shingle_sets = checkpoint(
        shingle_sets.join(sketches.select(*TEXT_KEY, "signature"), TEXT_KEY).drop(
            "variant"
        )
    )

    non_leaders = members.filter(col("doc_id") != col("leader"))
    components = connected_components(
        _find_leader_links(non_leaders, shingle_sets, settings)
    )
    unresolved = non_leaders.filter(col("size") > 2).select(
        "bucket", "doc_id", "n_shingles"
    )
    return connected_components(
        components.union(
            _find_cross_component_links(unresolved, components, shingle_sets, settings)
        )
    )


def _find_leader_links(
    non_leaders: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = shingle_sets.select("doc_id", column)
        with_leader = salted_join(
            checkpoint(pairs), values.toDF("leader", "theirs"), ["leader"]
        )
        return with_leader.join(values.toDF("doc_id", "ours"), "doc_id")

    doc_values = col("ours")
    leader_values = col("theirs")
    pairs = join_pair_values(
        non_leaders.select("doc_id", "leader").distinct(), "signature"
    )
    candidates = pairs.filter(
        estimate_similarity(doc_values, leader_values, settings)
        >= settings.least_estimate
    )
    overlap = size(array_intersect(doc_values, leader_values)).cast("bigint")
    return (
        join_pair_values(candidates.select("doc_id", "leader"), "shingles")
        .filter(settings.is_similar(overlap, size(doc_values) + size(leader_values)))
        .select("doc_id", "leader")
    )


def _find_cross_component_links(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Find edges between components that share an LSH bucket."""
    component_id = coalesce("component_id", "doc_id")
    members = members.join(components, "doc_id", "left").withColumn(
        "component_id", component_id
    )
    members = checkpoint(members)
    multi_component_buckets = (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("n_shingles").alias("volume"))
        .groupBy("bucket")
        .agg(
            F.max(struct("volume", "component_id"))["component_id"].alias("largest"),
            F.sum("volume").alias("total"),
            (F.sum("volume") - F.max("volume")).alias("outside"),
        )
        .filter(col("outside") > 0)
    )
    candidates = join_lookup(
        members, multi_component_buckets, ["bucket"], weight="total"
    )

    def explode_block_ids(volume_col: str, own_block_only: Column) -> Column:
        num_blocks = ceil(col(volume_col) / settings.tile_shingles)
        own_block = array(pmod(xxhash64("doc_id"), num_blocks))
        return explode(
            when(own_block_only, own_block).otherwise(sequence(lit(0), num_blocks - 1))
        )

    # Every member is a target, and those outside the largest component are also probes.
    # Each probe-target pair shares a tile.
    is_outside_largest = col("component_id") != col("largest")
    tiled = (
        candidates.withColumn(
            "probe", explode(array_distinct(array(lit(False), is_outside_largest)))
        )
        .withColumn("row", explode_block_ids("outside", own_block_only=col("probe")))
        .withColumn("column", explode_block_ids("total", own_block_only=~col("probe")))
        .select("bucket", "row", "column", "probe", "doc_id", "component_id")
    )
    return (
        tiled.join(shingle_sets, "doc_id")
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            lambda tile: _link_tile(tile, settings), "one bigint, other bigint"
        )
    )


def _link_tile(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare each probe with targets in other components and return the edges that merge them."""
    shingles, bounds = arrays.flatten_lists(tile["shingles"].combine_chunks())
    codes = pc.dictionary_encode(shingles).indices.to_numpy()
    sizes = np.diff(bounds)
    signatures = arrays.flatten_lists(tile["signature"].combine_chunks())[0].reshape(
        tile.num_rows, -1
    )
    is_probe = tile["probe"].to_numpy()
    initial_labels = tile["component_id"].to_numpy()
    labels = initial_labels.copy()
    probe_by_code = np.full(len(codes), -1, np.int32)
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (labels != labels[probe]))
        mismatches = _count_differing_minima(
            signatures[targets] ^ signatures[probe], settings
        )
        targets = targets[settings.estimate(mismatches) >= settings.least_estimate]
        probe_by_code[codes[bounds[probe] : bounds[probe + 1]]] = probe
        is_shared = (
            probe_by_code[codes[arrays.concat_ranges(bounds[targets], sizes[targets])]]
            == probe
        )
        overlap = arrays.sum_lists(is_shared, arrays.sizes_to_bounds(sizes[targets]))
        matches = targets[settings.is_similar(overlap, sizes[targets] + sizes[probe])]
        labels[np.isin(labels, labels[matches])] = labels[probe]
    component_ids, first_indices = np.unique(initial_labels, return_index=True)
    return pa.table({"one": component_ids, "other": labels[first_indices]}).filter(
        component_ids != labels[first_indices]
    )


def _count_differing_minima(
    xor_bits: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    mismatch_bits = xor_bits.copy()
    for shift in range(1, settings.bits):
        mismatch_bits |= xor_bits >> shift
    return np.bitwise_count((mismatch_bits & settings.lowest_bits).view(np.uint64)).sum(
        axis=1
    )


def _iter_shingle_sets(
    batches: Batches, settings: MinHashSettings
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    for batch in arrays.slice_batches(batches):
        words = Words(pc.ascii_lower(batch["text"]))
        keys = {name: batch[name] for name in TEXT_KEY}
        yield keys, *arrays.sort_unique_lists(
            *hash_shingles(words, settings.shingle_words)
        )


def _build_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for keys, shingles, bounds in _iter_shingle_sets(batches, settings):
            shingle_lists = arrays.to_list_array(shingles.view(np.int64), bounds)
            yield pa.record_batch({**keys, "shingles": shingle_lists})

    return texts.mapInArrow(
        shingle_batches, f"{TEXT_KEY_SCHEMA}, shingles array<bigint>"
    )


def _compute_minhashes(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash values using fixed permutations of the 32-bit integers."""
    seeds = arrays.mix64(np.arange(1, num_hashes + 1))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    codes = shingles.astype(np.uint32)
    minhashes = np.full((len(bounds) - 1, num_hashes), 2**32 - 1, np.uint32)
    for doc_minhashes, (start, end) in zip(minhashes, pairwise(bounds), strict=True):
        for block_start in range(start, end, _HASHING_BLOCK):
            permuted = (
                codes[block_start : min(block_start + _HASHING_BLOCK, end), None]
                * multipliers
            )
            permuted += increments
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
    # Mix so that a shingle's low bits are independent across hash functions.
    return arrays.mix64(minhashes + seeds)


def _compute_lsh_buckets(
    minhashes: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    return minhashes.reshape(len(minhashes), settings.bands, settings.band_rows).sum(
        axis=2
    )


def _pack_signatures(minhashes: np.ndarray, bits: int) -> np.ndarray:
    values_per_word = 64 // bits
    low_bits = np.pad(
        minhashes & (2**bits - 1), [(0, 0), (0, -minhashes.shape[1] % values_per_word)]
    )
    shifts = np.arange(0, 64, bits, dtype=np.uint64)
    return (low_bits.reshape(len(low_bits), -1, values_per_word) << shifts).sum(axis=2)
