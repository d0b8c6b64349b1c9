"""Test the transducer against the SentencePiece library, and check that encoding and decoding round-trip exactly."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.made_up import make_df
from tickerpulse.llm import queries, sentence_pieces
from tickerpulse.llm.piece_transducer import PieceTransducer

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 99,
    "a" * 999,
    "tab\t\r\n);\r",
    "\x00",
    "日本語 🦄 é é",
    "<s> </s> <0x41>",
]
TEXT_STRATEGY = st.text() | st.text(" ▁-=.\r\nabinté梦🦄ﬁＡ́ ")


def load_model_proto() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL).read_bytes()
    )


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=load_model_proto().SerializeToString())


@pytest.fixture(
    scope="module", params=["as given", "no prefix", "trimming", "NFKC", "unigram"]
)
def variant(request) -> tuple[PieceTransducer, SentencePieceProcessor]:
    """Return a transducer and a reference processor for each model configuration, using the default vocabulary."""
    model = load_model_proto()
    model.normalizer_spec.add_dummy_prefix = request.param != "no prefix"
    model.normalizer_spec.remove_extra_whitespaces = request.param == "trimming"
    if request.param == "NFKC":
        nfkc_model = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            nfkc_model.normalizer_spec.precompiled_charsmap
        )
    if request.param == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -3 - piece_id % 97 / 8
    return PieceTransducer(model), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_encoding_arbitrary_text_matches_library(variant, texts):
    transducer, library = variant
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        library.decode(row) or "" for row in ids.to_pylist()
    ]


def test_encoding_long_unsplittable_text_matches_library(variant):
    transducer, library = variant
    texts = [
        "a" * 30_001,
        " " * 3000 + "x",
        random_text(1, 3000).replace(" ", ""),
        "=-" * 999,
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1))
def test_decoding_arbitrary_ids_matches_library(library, ids):
    decoded = sentence_pieces.load_model().decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids)]


def test_edge_cases_round_trip(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, random_text(1, 400_000), "short"]),
        (None, "no id"),
        (77, "twice"),
        (77, "twice"),
    ]
    model = sentence_pieces.load_model()
    encoded = sentence_pieces.encode(documents(spark, rows), model)
    expected = [
        (doc_id, ids := library.encode(text or ""), len(ids), True)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(expected, key=str)
    assert_rows_equal(
        sentence_pieces.decode(encoded, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_literal_whitespace_marker_fails_round_trip_check(spark):
    assert (
        not sentence_pieces.encode(
            documents(spark, [(1, "a▁b")]), sentence_pieces.load_model()
        )
        .first()
        .round_trips
    )


def test_decode_handles_null_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 2], [None], [-1], [32_000], [3 + 0xE6]]
    df = make_df(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    decoded = sentence_pieces.decode(df, sentence_pieces.load_model())
    assert_rows_equal(decoded, list(enumerate(["", "", "", " ⁇ ", " ⁇ ", " ⁇ ", "�"])))


def test_encoding_sample_data_matches_library(spark, samples, library):
    sf_dir = str(samples / "sf0.01")
    docs = queries.table(spark, sf_dir, "documents").collect()
    actual = {
        row.doc_id: (row.ids, row.round_trips)
        for row in queries.piece_ids(spark, sf_dir).collect()
    }
    assert actual == {doc.doc_id: (library.encode(doc.text), True) for doc in docs}


def test_rejects_model_without_byte_fallback():
    model = load_model_proto()
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceTransducer(model)


def test_empty_input_returns_no_rows(spark):
    model = sentence_pieces.load_model()
    empty_df = with_conflicting_columns(make_df(spark, "doc_id long, text string", []))
    assert (
        sentence_pieces.decode(sentence_pieces.encode(empty_df, model), model).collect()
        == []
    )
