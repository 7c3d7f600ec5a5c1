"""Surface text features that separate prose from junk in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fuelstats.llm import arrays
from fuelstats.llm.words import PADDING, Words, hash_shingles

# Byte classes used for ratio features: uppercase, digits, periods and commas, symbols, newlines.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
    b"\n",
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. The first feature is ``log1p`` of the word count."""
    words = Words(texts)
    word_count = np.maximum(words.counts, 1)
    byte_count = np.maximum(np.diff(words.offsets) - PADDING, 1)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    shingles, shingle_bounds = hash_shingles(words, _PHRASE_WORDS)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    ratios = [
        *(_count_byte_classes(words) / byte_count),
        arrays.sum_lists(word_lengths <= _SHORT_WORD_BYTES, words.bounds) / word_count,
        arrays.sum_lists(word_lengths == 1, words.bounds) / word_count,
        arrays.sum_lists(repeats_previous, words.bounds) / word_count,
        _count_repeats(hashes, words.bounds) / word_count,
        _count_repeats(shingles, shingle_bounds) / word_count,
    ]
    log_mean_length = np.log1p(
        arrays.sum_lists(word_lengths, words.bounds) / word_count
    )
    return np.column_stack(
        [np.log1p(words.counts), 1 / word_count, log_mean_length, *ratios]
    )


def hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return signed hashes of each text's distinct ASCII-lowercased words, and the list bounds."""
    words = Words(pc.ascii_lower(texts))
    return arrays.sort_unique_lists(words.hashes().view(np.int64), words.bounds)


def _count_byte_classes(words: Words) -> np.ndarray:
    lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        lookup[list(members)] = class_id
    classes = np.frombuffer(words.data.tobytes().translate(lookup.tobytes()), np.uint8)
    positions = np.flatnonzero(classes)
    bounds = np.searchsorted(positions, words.offsets)
    class_ids = classes[positions]
    return np.array(
        [arrays.sum_lists(class_ids == i + 1, bounds) for i in range(lookup.max())]
    )


def _count_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(bounds - arrays.sort_unique_lists(hashes, bounds)[1])
