"""Encode texts with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fuelstats.llm import arrays

# Bytes of text per call needed to amortize the cost of the cache lookup.
ENCODING_BYTES = 4 * 1024**2

_MAX_CACHE_BYTES = 48 * 1024**2

# Encodings from ``tokenizers`` use about 100 times the memory of their input text.
_LIBRARY_BATCH_BYTES = 64 * 1024

# First UTF-8 bytes that guarantee a character is not ASCII or Unicode whitespace.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Last UTF-8 bytes that guarantee a character is neither a space nor the space marker U+2581.
_ENDS_WORD = ~np.isin(np.arange(256), [0x20, 0x81])


def set_thread_count(count: int) -> None:
    """Set the size of the ``tokenizers`` thread pool.

    The pool is created once per process, so the first call determines its size.
    """
    os.environ["RAYON_NUM_THREADS"] = str(max(count, 2))
    os.environ["TOKENIZERS_PARALLELISM"] = str(count > 1).lower()


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Batch-encode the texts and return the token ids of each, without special tokens."""
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for batch in arrays.slice_batches(
        [pa.record_batch({"text": texts})], size=_LIBRARY_BATCH_BYTES
    ):
        strings = batch["text"].to_numpy(zero_copy_only=False).tolist()
        results = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        encoded.append(pa.array([result.ids for result in results], encoded[0].type))
    return pa.concat_arrays(encoded)


class WordCache:
    """Token id cache for tokenizers that start a new token at each single space between words.

    Texts are split at those spaces, and each part's token ids are cached. The cache is cleared when
    full. Set ``adds_space`` if the tokenizer prepends a space to every text; that prefix replaces
    the leading space of a part. ``encode_parts`` is an optional, faster alternative to
    ``encode_whole`` for encoding cache misses.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        adds_space: bool = False,
        encode_parts: Callable[[pa.Array], pa.ListArray] | None = None,
    ) -> None:
        self._encode_parts = encode_parts or partial(encode_whole, tokenizer)
        self._adds_space = adds_space
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token ids as ``encode_whole``. ``texts`` must not contain nulls."""
        if self._adds_space:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = arrays.from_binary(texts)
        spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = (
            _ENDS_WORD[data[spaces - 1]] & _STARTS_WORD[data[spaces + 1]]
        )
        is_boundary[offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        parts = pc.dictionary_encode(arrays.to_binary(data, part_offsets))
        ids, bounds = arrays.flatten_lists(
            self._ids_of(parts.dictionary).take(parts.indices)
        )
        return arrays.to_list_array(ids, bounds[np.searchsorted(part_offsets, offsets)])

    def _ids_of(self, parts: pa.BinaryArray) -> pa.ListArray:
        if self._parts.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        part_indices = (
            pc.index_in(self._parts, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        to_encode = (
            pc.binary_replace_slice(misses, 0, 1, "") if self._adds_space else misses
        )
        new_ids = self._encode_parts(to_encode.view(pa.string()))
        self._parts = pa.concat_arrays([self._parts, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
