"""Vectorized word splitting and shingle hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fuelstats.llm.arrays import sizes_to_bounds, from_binary, mix64, concat_ranges

SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bytes are read eight at a time, so each text is padded with eight trailing spaces.
PADDING = 8

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_HASH_STEP = 0x9E3779B97F4A7C15


class Words:
    """The UTF-8 byte offsets of the words in a batch of texts.

    ``data`` holds the padded texts, delimited by ``offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``j`` contains words ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        self.data, self.offsets = from_binary(
            pc.binary_join_element_wise(texts, "", " " * PADDING)
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        prefixes = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.astype(np.uint64) * _HASH_STEP)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def hash_word_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` consecutive words."""
    window_count = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(window_count, np.uint64)
    for shift in range(width):
        window_hashes *= _HASH_STEP
        window_hashes += hashes[shift : shift + window_count]
    return mix64(window_hashes)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, in order, and their per-text bounds.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
    lengths = words.counts + pad_counts
    sizes = np.maximum(lengths - width + 1, 0)
    return hash_word_windows(padded, width)[
        concat_ranges(sizes_to_bounds(lengths)[:-1], sizes)
    ], sizes_to_bounds(sizes)
