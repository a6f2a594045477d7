"""Tests comparing the backtracking encoder and the decoder with the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staycast.llm.backtracking import BacktrackingTokenizer
from staycast.llm.queries import PIECE_MODEL
from staycast.llm.sentence_pieces import (
    PieceCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from staycast.llm.token_ids import pack_ids, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_index_by_id,
    make_documents_df,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


def assert_matches_reference(codec, reference, texts):
    expected = [reference.encode(text) for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [
        np.frombuffer(packed, "<u4").tolist() for packed in ids.to_pylist()
    ] == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in expected
    ]


def test_backtracks_when_longest_match_is_unreachable_by_merges():
    tokenizer = BacktrackingTokenizer({"cd": 3, "ab": 2, "abc": 1})
    assert (tokenizer.split("abc"), tokenizer.split("abcd"), tokenizer.split("")) == (
        ["abc"],
        ["ab", "cd"],
        [],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\t.-=ab"), min_size=1))
def test_codec_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_matches_reference(codec, library, texts)


def test_codec_matches_reference_on_tied_scores_and_concatenated_pieces(codec, library):
    rng = random.Random(9)
    char_runs = [
        f"x{character * length}y"
        for character in " -a=.*"
        for length in [*range(1, 70), 5001]
    ]
    concatenated_pieces = [
        "".join(library.id_to_piece(rng.choices(range(32_000), k=12)))
        for _ in range(1500)
    ]
    assert_matches_reference(codec, library, char_runs + concatenated_pieces)


def test_decode_matches_reference_on_arbitrary_ids(codec, library):
    rng = random.Random(90)
    pieces = [
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
        "▁",
        "▁a",
        "b",
    ]
    edge_case_ids = [0, 1, 2, *library.piece_to_id(pieces)]
    rows = [rng.choices(edge_case_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    assert codec.decode(pa.array(map(pack_ids, rows))).to_pylist() == [
        library.decode(ids) for ids in rows
    ]


def test_edge_case_rows_round_trip(spark, codec, library):
    docs_df = make_edge_case_documents(spark)
    encoded = check_and_index_by_id(encode_and_decode(docs_df, codec))
    decoded = check_and_index_by_id(decode_ids(encode_texts(docs_df, codec), codec))
    for doc_id, text in EDGE_CASE_ROWS:
        assert encoded[doc_id].ids == pack_ids(library.encode(text or ""))
        assert encoded[doc_id].decoded == decoded[doc_id].text == (text or "")


def test_handles_null_ids_malformed_text_and_empty_tables(spark, codec):
    assert (
        decode_ids(spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), codec)
        .first()
        .text
        == ""
    )
    assert (
        encode_and_decode(
            spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text"), codec
        )
        .first()
        .decoded
        == "a�"
    )
    assert encode_and_decode(make_documents_df(spark, []), codec).collect() == []
