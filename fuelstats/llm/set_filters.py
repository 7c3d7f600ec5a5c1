"""Candidate filters for an exact Jaccard similarity join, applied to posting arrays within a task.

Under a global token order, two similar sets share a token in their prefixes (prefix filter), have
similar sizes (length filter), and have enough tokens remaining from their first shared token
(positional filter; Xiao et al. 2008). The Hamming distance between their parity bitmaps is also at
most the size of their symmetric difference (Sandes et al. 2020). No filter has false negatives.
"""

import numpy as np

from fuelstats.llm import arrays

PROBE, INDEX = 1, 2

BITMAP_WORDS = 4

# One posting per prefix token of a line. ``rest`` counts the remaining tokens, including this one.
POSTING = np.dtype(
    [
        ("list", "<u4"),
        ("role", "u1"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("rest", "<i4"),
        ("bitmap", "<u8", BITMAP_WORDS),
    ]
)

_PAIR_BATCH_SIZE = 500_000


def compute_prefix_sizes(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the prefix length each set needs to guarantee overlap with every similar set."""
    return sizes * (100 - threshold_pct) // 100 + 1


def build_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each set. All sets must be non-empty.

    A bit is set when an odd number of the set's tokens hash to it.
    """
    bits = np.uint64(1) << (tokens >> 32 & 63)
    words = tokens >> 38 & BITMAP_WORDS - 1
    parities = [
        np.bitwise_xor.reduceat(bits * (words == word), bounds[:-1])
        for word in range(BITMAP_WORDS)
    ]
    return _fold_bitmaps(np.column_stack(parities), np.diff(bounds))


def find_candidate_pairs(
    postings: np.ndarray, threshold_pct: int, quota: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with the earlier lines in its posting list that pass all filters.

    Return three index arrays: the probes, their candidates, and the probes that exceed ``quota``.
    Each probe is limited to ``quota`` pairs to avoid quadratic output for groups of similar lines.
    """
    sizes = postings["size"].astype(np.int64)
    remaining = postings["rest"].astype(np.int64)
    doc_ids = postings["doc_id"].copy()
    line_keys = postings["variant"].astype(np.int64) << 32 | postings["line"]
    folded_bitmaps = np.bitwise_xor.reduce(postings["bitmap"], axis=1)
    list_keys = postings["list"].astype(np.int64) << 31
    order = np.argsort(list_keys + sizes)
    probes, index = (
        order[postings["role"][order] & role > 0] for role in (PROBE, INDEX)
    )

    index_keys = (list_keys + sizes)[index]
    min_sizes = -(-sizes * threshold_pct // 100)
    max_sizes = np.minimum(
        remaining * (100 + threshold_pct) // threshold_pct - sizes, 2**31 - 1
    )
    cursors = np.searchsorted(index_keys, (list_keys + min_sizes)[probes], side="left")
    ends = np.searchsorted(index_keys, (list_keys + max_sizes)[probes], side="right")

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size_sum = sizes[left] + sizes[right]
        max_dist = size_sum * (100 - threshold_pct) // (100 + threshold_pct)
        distances = np.bitwise_count(folded_bitmaps[left] ^ folded_bitmaps[right])
        hits = np.flatnonzero(distances <= max_dist)
        left = left[hits]
        right = right[hits]
        size_sum = size_sum[hits]
        max_dist = max_dist[hits]
        bitmap_diff = postings["bitmap"][left] ^ postings["bitmap"][right]
        bitmap_diff = _fold_bitmaps(bitmap_diff, np.minimum(sizes[left], sizes[right]))
        same_doc = doc_ids[right] == doc_ids[left]
        return hits[
            np.where(
                same_doc,
                line_keys[right] < line_keys[left],
                doc_ids[right] < doc_ids[left],
            )
            & (
                np.minimum(remaining[left], remaining[right]) * (100 + threshold_pct)
                >= size_sum * threshold_pct
            )
            & (np.bitwise_count(bitmap_diff).sum(axis=1) <= max_dist)
        ]

    pair_counts = np.zeros(len(postings), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    while (is_active := (cursors < ends) & (pair_counts[probes] <= quota)).any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        steps = np.minimum(ends - cursors, _PAIR_BATCH_SIZE // len(probes) + 1)
        left, right = (
            np.repeat(probes, steps),
            index[arrays.concat_ranges(cursors, steps)],
        )
        passed = filter_pairs(left, right)
        left, right = left[passed], right[passed]
        ranks = pair_counts[left] + arrays.concat_ranges(
            0, np.diff(arrays.find_run_bounds(left))
        )
        pairs.append(np.stack([left, right])[:, ranks < quota])
        np.add.at(pair_counts, left, 1)
        cursors += steps
    return *np.concatenate(pairs, axis=1), np.flatnonzero(pair_counts > quota)


def _fold_bitmaps(bitmaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR-fold bitmaps in place, keeping at least one bit per token, so small sets shuffle less."""
    for half in (2, 1):
        can_fold = sizes <= 64 * half
        bitmaps[can_fold, :half] ^= bitmaps[can_fold, half : 2 * half]
        bitmaps[can_fold, half:] = 0
    return bitmaps
