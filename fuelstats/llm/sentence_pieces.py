"""Encode and decode documents with a SentencePiece model, using the ``tokenizers`` library."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import select_texts
from fuelstats.llm.piece_model import CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from fuelstats.llm.word_cache import (
    ENCODING_BYTES,
    WordCache,
    encode_whole,
    set_thread_count,
)

DEFAULT_THREADS = 2

_WORDS_PER_RUN = 64


def encode_documents(
    docs: DataFrame,
    model_path: str | Path,
    verify: bool = False,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Return ``doc_id`` and the piece ``ids`` for every row, including duplicates.

    Empty text produces no ids. Each task encodes its batches on ``threads`` threads, with no
    shuffle. ``verify`` adds two flags: ``parity`` (the ``sentencepiece`` library produces the same
    ids) and ``round_trip`` (the ids decode to the original text). Text that is changed by the
    model's normalisation, or contains a literal U+2581 marker, does not round-trip.
    """
    serialized = Path(model_path).read_bytes()
    model = PieceModel.parse(serialized)

    def encode_batches(batches: Batches) -> Batches:
        set_thread_count(threads)
        tokenizer = model.tokenizer()
        decoder = _Decoder(model)
        cache = WordCache(
            tokenizer,
            adds_space=True,
            encode_parts=_BatchedWordEncoder(model, tokenizer).encode,
        )
        encode = (
            cache.encode if model.splits_at_spaces else partial(encode_whole, tokenizer)
        )
        reference = (
            sentencepiece.SentencePieceProcessor(model_proto=serialized)
            if verify
            else None
        )
        for batch in arrays.slice_batches(batches, size=ENCODING_BYTES):
            ids = encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if verify:
                columns["parity"] = [
                    np.array_equal(
                        reference.encode_as_numpy(text), actual_ids.values.to_numpy()
                    )
                    for text, actual_ids in zip(
                        batch["text"].to_pylist(), ids, strict=True
                    )
                ]
                columns["round_trip"] = pc.equal(decoder.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    flag_schema = ", parity boolean, round_trip boolean" if verify else ""
    return select_texts(docs).mapInArrow(
        encode_batches, f"doc_id bigint, ids array<int>{flag_schema}"
    )


def decode_documents(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null lists and control pieces decode to empty strings. Null or out-of-vocabulary ids map to
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = PieceModel.parse(Path(model_path).read_bytes())

    def decode_batches(batches: Batches) -> Batches:
        decoder = _Decoder(model)
        for batch in arrays.slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class _BatchedWordEncoder:
    """Encodes words in batches, since the library's per-text overhead exceeds the per-word cost."""

    def __init__(self, model: PieceModel, tokenizer: Tokenizer) -> None:
        self._encode = partial(encode_whole, tokenizer)
        self._starts_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in model.pieces]
        )

    def encode(self, parts: pa.StringArray) -> pa.ListArray:
        is_word = np.array(pc.match_substring_regex(parts, rf"\A[^ {SPACE_MARKER}]+\z"))
        words = parts.filter(is_word)
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_RUN), len(words))
        ids, _ = arrays.flatten_lists(
            self._encode(pc.binary_join(arrays.to_list_array(words, bounds), " "))
        )
        word_starts = np.flatnonzero(self._starts_word[ids])
        # A model with no standalone space marker piece may leave the start of a word unmarked.
        if len(word_starts) != len(words):
            return self._encode(parts)
        encoded_words = arrays.to_list_array(ids, np.append(word_starts, len(ids)))
        encoded_parts = pa.concat_arrays(
            [encoded_words, self._encode(parts.filter(~is_word))]
        )
        input_order = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return encoded_parts.take(input_order)


class _Decoder:
    """Decodes whole batches by table lookup to avoid the library's per-piece string allocation."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        strip_leading_space = model.adds_space or model.squeezes_spaces
        initial_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_spelled = np.array(model.kinds) != CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        vocab_size = len(self._is_spelled)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        has_text = self._is_spelled[ids]
        id_bounds = arrays.sizes_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = ids[has_text]
        bounds = arrays.sizes_to_bounds(arrays.sum_lists(has_text, id_bounds))
        ids[bounds[:-1][np.diff(bounds) > 0]] += vocab_size
        texts = pc.binary_join(
            arrays.to_list_array(self._surfaces.take(ids), bounds), b""
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
