"""Tests for the rebuilt tokenizer: parity with SentencePiece on full texts, and encode/decode round trips."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, edge_case_rows
from tickwarden.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tickwarden.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tickwarden.llm.queries import PIECE_MODEL_FILE, load_default_codec
from tickwarden.session import create_local_df

TEXT_FRAGMENTS = [*"  ac-.7\n\té😀ﬁÁ", " " * 7, "ab", "the", "--", "<s>", "<0x41>"]


def random_texts(parts, count=1500):
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(count)]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * number) + encode_varint(value)


def make_unigram_model(normalizer):
    """Build a small serialized unigram model by encoding its protobuf fields directly."""
    rng = random.Random(1)
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        *((f"<0x{code:02X}>", BYTE) for code in range(256)),
    ]
    pieces += [
        (text, NORMAL)
        for text in "▁ a b c t h e f i - . é ab ▁a ▁ab bc abc the ▁the he -- fi".split()
    ]
    encoded_pieces = (
        field(1, text.encode()) + field(2, -rng.uniform(1, 9)) + field(3, piece_type)
        for text, piece_type in pieces
    )
    return (
        b"".join(field(1, piece) for piece in encoded_pieces)
        + field(2, field(3, 1) + field(35, 1))
        + normalizer
    )


@pytest.fixture(scope="module")
def serialized():
    return (Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE).read_bytes()


@pytest.mark.parametrize(
    "parts",
    [TEXT_FRAGMENTS, [*TEXT_FRAGMENTS, "▁"], ["a ", "the ", "é ", "b"]],
    ids=["odd", "markers", "plain"],
)
def test_encode_and_decode_match_sentencepiece(serialized, parts):
    codec = PieceCodec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = random_texts(parts)
    for batch in (texts[:500], texts[250:], [text.strip() for text in texts]):
        ids, parity = codec.encode(pa.array(batch))
        assert ids.to_pylist() == reference.encode(batch) and parity.all()
        assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


def test_rebuilt_tokenizer_round_trips_standalone(serialized):
    tokenizer = PieceModel.parse(serialized).tokenizer()
    texts = random_texts(TEXT_FRAGMENTS, 200)
    assert (
        tokenizer.decode_batch(
            [encoding.ids for encoding in tokenizer.encode_batch(texts)]
        )
        == texts
    )


@pytest.mark.parametrize("normalizes", [False, True])
def test_rebuilt_unigram_model_preserves_scores_and_normalizer(normalizes):
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    normalizer = field(
        3,
        field(2, PieceModel.parse(nfkc).character_map if normalizes else b"")
        + field(4, normalizes),
    )
    model = make_unigram_model(normalizer)
    texts = random_texts([part for part in TEXT_FRAGMENTS if "-" not in part])
    ids, parity = PieceCodec(model).encode(pa.array(texts))
    assert (
        ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)
        and parity.all()
    )


def test_parity_is_false_only_for_mismatched_texts(serialized):
    codec = PieceCodec(serialized)
    codec._tokenizer.add_tokens(["zzq"])
    assert codec.encode(pa.array(["a b", "a zzq b", ""]))[1].tolist() == [
        True,
        False,
        True,
    ]


def test_rejects_truncated_model(serialized):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(serialized[:1001])


def test_edge_case_rows_round_trip(spark):
    codec = load_default_codec(spark)
    docs = make_documents(spark, edge_case_rows())
    encoded = encode_pieces(docs, codec)
    assert encoded.filter(
        "NOT (parity AND round_trip AND n_tokens = size(ids))"
    ).isEmpty()
    assert_rows(
        decode_pieces(encoded, codec).select("doc_id", "text"),
        [(i, text or "") for i, text in edge_case_rows()],
    )
    assert encode_pieces(docs.limit(0), codec).count() == 0


def test_decode_handles_null_empty_and_invalid_ids(spark):
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([1, 272, None, -4, 99_999, 2],), ([272, 258],)],
        "ids array<int>",
    )
    assert_rows(
        decode_pieces(ids_df, load_default_codec(spark)).select("text"),
        [("",), ("",), ("the",), ("the�",)],
    )
