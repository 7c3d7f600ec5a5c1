"""Test tokenization, chunking and packing against the tokenizer and the minimum sequence count."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fuelstats.llm import packing, patterns, queries, word_cache
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    random_words,
)

FRAGMENTS = [*"ab1's., \n\t  　\u0085é漢", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))
    )


def assert_packed(pieces, rows, tokenizer, capacity):
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            chunk = np.array(token_ids[max(end - capacity, 0) : end], "<u4")
            expected.append(
                (doc_id, piece_index, end - len(chunk), len(chunk), zlib.crc32(chunk))
            )
    assert sorted(tuple(piece[:5]) for piece in pieces) == sorted(expected)
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    assert len(sequences) <= 1.02 * sum(piece.length for piece in pieces) / capacity + 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_word_cache_matches_tokenizer(tokenizer, texts):
    cache = word_cache.WordCache(tokenizer)
    expected = [tokenizer.encode(t).ids for t in texts]
    assert cache.encode(pa.array(texts[:1])).to_pylist() == expected[:1]
    assert cache.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 40, 10**9]), min_size=1, max_size=40))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in patterns.plan_packing(np.array([0, *counts])).items():
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    candidates = np.array(
        [p for p in combinations_with_replacement(range(31), 3) if sum(p) == 30]
    )
    target_counts = np.concatenate([[0], np.random.default_rng(1).integers(0, 500, 30)])
    repeats = patterns.fit_repeats(candidates, target_counts)
    design_matrix = np.array(
        [np.bincount(pattern, minlength=31) for pattern in candidates]
    )[:, 1:]
    negative_gradient = design_matrix @ (target_counts[1:] - repeats @ design_matrix)
    assert repeats.min() >= 0 and negative_gradient.max() < 1e-5
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-5


def test_fitted_patterns_outperform_best_fit_on_adversarial_input():
    histogram = np.bincount([3, 3, 4], minlength=11) * 600
    assert patterns.plan_packing(histogram).total() == 600
    assert patterns.pack_best_fit(histogram).total() == 700


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_packed_sequences_match_document_tokens(spark, either_route, name):
    rng = random.Random(10)
    path = queries.get_tokenizer_path(name)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(random_words(rng, rng.randrange(40))) for _ in range(150)),
        ]
    )
    rows += [(1, "a" + " a" * 62), (2, "a" + " a" * 63), (3, "twice"), (3, "twice")]
    pieces_df = packing.split_into_pieces(
        make_documents_df(spark, rows), path, 64, with_ids=True
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    pieces = packed_df.collect()
    assert_packed(pieces, rows, Tokenizer.from_file(str(path)), 64)
    sequences = {
        sequence_id: token_ids
        for sequence_id, token_ids, _ in collect_rows(
            packing.assemble_sequences(packed_df)
        )
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][piece.offset :][: piece.length] == piece.ids


def test_empty_input_returns_no_pieces(spark):
    path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(make_documents_df(spark, []), path)
        ).count()
        == 0
    )
