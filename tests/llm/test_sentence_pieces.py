"""Test SentencePiece encoding and decoding against the `sentencepiece` library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airshed.llm import queries, sentence_pieces
from airshed.llm.piece_codec import PieceCodec
from airshed.llm.piece_model import load_piece_model
from airshed.llm.suffix_array import occurrences
from airshed.llm.texts import Texts
from airshed.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    get_physical_plan,
)

FRAGMENTS = [
    *"aét1'=!\n\t\x00\xa0▁😀中🦩 ",
    "     ",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    "--",
    "aaaa",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


@pytest.fixture(scope="module")
def library(piece_model_path):
    return SentencePieceProcessor(model_file=piece_model_path)


def write_modified_model(path: str, output_dir: Path, modify) -> str:
    model = ModelProto.FromString(Path(path).read_bytes())
    modify(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


def as_unigram(model):
    """Convert the model to unigram, using synthetic scores that sum exactly in float32."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece.NORMAL:
            piece.score = -2 - piece_id * 7919 % 4096 / 512


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    symbols = rng.choice([0, 1, 1, 1, 2, 3000], 400)
    patterns = [
        rng.choice([1, 1, 2, 3000], rng.integers(1, 12)).tolist() for _ in range(200)
    ]
    matches = occurrences(
        symbols, np.array([pattern + [0] * (11 - len(pattern)) for pattern in patterns])
    )
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)].tolist() == pattern
    ]


@pytest.mark.parametrize(
    "change", [lambda model: None, as_unigram, without_byte_fallback]
)
def test_encode_and_decode_match_sentencepiece(piece_model_path, tmp_path, change):
    model = load_piece_model(write_modified_model(piece_model_path, tmp_path, change))
    codec = PieceCodec(model)
    texts = generate_random_texts(4000) + [" " * count for count in range(70)]
    ids = codec.encode(Texts.of(pa.array(texts)))
    assert ids.to_pylist() == model.library.encode(texts)
    assert codec.decode(ids).to_pylist() == model.library.decode(ids.to_pylist())


def test_rejects_model_with_user_defined_pieces(piece_model_path, tmp_path):
    def mark_piece_user_defined(model):
        model.pieces[1000].type = ModelProto.SentencePiece.USER_DEFINED

    with pytest.raises(ValueError, match="no plain unigram or BPE"):
        load_piece_model(
            write_modified_model(piece_model_path, tmp_path, mark_piece_user_defined)
        )


def test_sample_documents_round_trip(spark, sample_dir, sample_rows, library):
    ids_by_doc = {doc_id: library.encode(text) for doc_id, text in sample_rows}
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_rows_equal(queries.piece_ids(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_without_shuffle(spark, piece_model_path, library):
    encoded_df = sentence_pieces.encode(
        create_edge_case_documents_df(spark), piece_model_path, batch_bytes=4000
    )
    decoded_df = sentence_pieces.decode(encoded_df, piece_model_path)
    expected = [
        (n, library.encode(text or ""), text or "", "theirs")
        for n, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "text", "score"), expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decode_handles_empty_control_and_invalid_ids(spark, piece_model_path, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    word_id = library.piece_to_id("▁the")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, 2], "the"),
        ([lead_byte_id, word_id], "� the"),
    ]
    cases += [([invalid_id], " ⁇ ") for invalid_id in (None, -1, 32_000)]
    encoded_df = create_local_dataframe(
        spark, [(ids,) for ids, _ in cases], "ids array<int>"
    )
    assert_rows_equal(sentence_pieces.decode(encoded_df, piece_model_path), cases)


def test_encode_flags_lossy_text_and_handles_empty_input(spark, piece_model_path):
    encoded_df = sentence_pieces.encode(documents(spark, ["a▁b"]), piece_model_path)
    assert not encoded_df.first().round_trip
    assert sentence_pieces.encode(documents(spark, []), piece_model_path).isEmpty()
