"""Test the rebuilt tokenizer for parity with the SentencePiece library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fuelstats.llm import queries, sentence_pieces
from fuelstats.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from fuelstats.llm.word_cache import WordCache, encode_whole
from fuelstats.sources.literal import literal_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, assign_doc_ids

FRAGMENTS = [
    *"abc  \n\t▁é漢🦩 ",
    " " * 15,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
    "2024",
]


def model_path():
    return queries.get_tokenizer_path(queries.SENTENCE_PIECE_MODEL)


def make_unigram_model(
    byte_fallback: bool, add_dummy_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Serialize a small unigram model with random scores by encoding its protobuf fields."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(11)
    suffixes = [
        "".join(letters) for size in range(3) for letters in product("abc", repeat=size)
    ]
    pieces = [("<unk>", UNKNOWN), ("<s>", CONTROL)]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256) if byte_fallback]
    pieces += [(f"▁{suffix}", NORMAL) for suffix in suffixes] + [
        (c, NORMAL) for c in "abc<>sunk0x41"
    ]
    pieces += [("ab", NORMAL), ("bc", NORMAL), ("abc", NORMAL)]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, -rng.uniform(1, 9), 0x18, piece_type)
        for text, piece_type in pieces
    )
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def assert_parity(model_proto):
    rng = random.Random(12)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(3_000)]
    texts += [" " * size + suffix for size in range(70) for suffix in ("", "a", "the")]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    model = PieceModel.parse(model_proto)
    assert encode_whole(model.tokenizer(), pa.array(texts)).to_pylist() == expected
    if model.splits_at_spaces:
        assert (
            WordCache(model.tokenizer(), True).encode(pa.array(texts)).to_pylist()
            == expected
        )


def test_bpe_token_ids_match_sentencepiece():
    assert_parity(model_path().read_bytes())


@pytest.mark.parametrize("options", list(product([False, True], repeat=3)), ids=str)
def test_unigram_token_ids_match_sentencepiece(options):
    assert_parity(make_unigram_model(*options))


@pytest.mark.parametrize("size", [0, 1, 100])
def test_rejects_truncated_model(size):
    with pytest.raises(ValueError):
        PieceModel.parse(model_path().read_bytes()[:size])


def test_edge_case_documents_round_trip(spark):
    rows = (
        assign_doc_ids([*EDGE_CASE_TEXTS, "long text " * 50_000]) + [(1, "twice")] * 2
    )
    encoded_df = sentence_pieces.encode_documents(
        make_documents_df(spark, rows), model_path()
    )
    decoded_df = sentence_pieces.decode_documents(encoded_df, model_path())
    assert_same_rows(
        collect_rows(decoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_literal_whitespace_marker_fails_round_trip_check(spark):
    encoded_df = sentence_pieces.encode_documents(
        make_documents_df(spark, [(1, "a▁b")]), model_path(), verify=True
    )
    assert collect_rows(encoded_df.select("parity", "round_trip")) == [(True, False)]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(13)
    reference = SentencePieceProcessor(model_file=str(model_path()))
    token_ids = [0, 1, 2, 35, 68, 133, 175, 229, 259, 272, 274, 28706]
    sequences = [rng.choices(token_ids[3:], k=rng.randrange(7)) for _ in range(300)]
    sequences += [[1, 272, 2], [0, 272], [272, 1, 272]]
    rows = [*enumerate(sequences), (-1, None), (-2, [272, None, 32_000, -5])]
    encoded_df = literal_table(spark, rows, "doc_id bigint, ids array<int>")
    expected = [
        *enumerate(reference.decode(sequences)),
        (-1, ""),
        (-2, reference.decode([272, 0, 0, 0])),
    ]
    assert_same_rows(
        collect_rows(sentence_pieces.decode_documents(encoded_df, model_path())),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = sentence_pieces.encode_documents(
        make_documents_df(spark, []), model_path()
    )
    assert sentence_pieces.decode_documents(encoded_df, model_path()).count() == 0


@pytest.mark.parametrize(
    "options", [None, *product([False, True], [True], [False, True])], ids=str
)
def test_encodes_uncached_words_in_batches(options, monkeypatch):
    model_proto = make_unigram_model(*options) if options else model_path().read_bytes()
    rng = random.Random(14)
    model = PieceModel.parse(model_proto)
    encoder_inputs = []
    words = [
        "".join(rng.choices("abc\né漢🦩", k=rng.randrange(1, 6))) for _ in range(3_000)
    ]
    words += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(200)]
    rng.shuffle(words)
    monkeypatch.setattr(
        sentence_pieces,
        "encode_whole",
        lambda tokenizer, texts: encoder_inputs.extend(texts)
        or encode_whole(tokenizer, texts),
    )
    token_ids = sentence_pieces._BatchedWordEncoder(model, model.tokenizer()).encode(
        pa.array(words)
    )
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(words)
    assert len(encoder_inputs) < len(words) / 10
