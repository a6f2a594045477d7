"""Tests that packing plans match reference bin packing and packed sequences match the tokenizer's output."""

import random
import sys
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staycast.llm.byte_pairs import BytePairEncoder
from staycast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from staycast.llm.packing_plan import plan_packing
from staycast.llm.queries import PACKING_TOKENIZER
from staycast.llm.token_ids import pack_ids, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [*" \n\t\r\xa0\u3000\x1cé1.,a", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            bin_loads[-1] += candidate_lengths[-1]
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(1, 11), max_size=120))
def test_plan_matches_reference_pairing_and_best_fit_packing(lengths):
    bin_loads = Counter()
    ranks_by_length = defaultdict(list)
    for placement in plan_packing(Counter(lengths), 30):
        for index, rank in enumerate(range(placement.first_rank, placement.end_rank)):
            sequence_index, slot = divmod(index, placement.per_sequence)
            assert (
                bin_loads[placement.first_sequence + sequence_index]
                == placement.first_offset + slot * placement.length
            )
            bin_loads[placement.first_sequence + sequence_index] += placement.length
            ranks_by_length[placement.length].append(rank)
    assert ranks_by_length == {
        length: list(range(n)) for length, n in Counter(lengths).items()
    }
    assert sorted(bin_loads.values()) == reference_packing(lengths, 30) and set(
        bin_loads
    ) == set(range(len(bin_loads)))


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(10)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_segmented_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        pack_ids(ids_of(text)) for text in texts
    ]


def test_pre_tokenizer_treats_all_alphabetic_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert (
        len(
            Tokenizer.from_file(
                resolve_tokenizer_path(PACKING_TOKENIZER)
            ).pre_tokenizer.pre_tokenize_str(letters)
        )
        == 1
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.usefixtures("many_partitions")
def test_documents_round_trip_through_packed_sequences(spark, encoder, ids_of):
    rng = random.Random(100)
    texts = (
        [generate_text(rng, rng.randint(0, 70)) for _ in range(150)]
        + [" a" * 63, " a" * 64]
        + ["tie"] * 80
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(
            make_documents_df(spark, texts), encoder.encode, 0, capacity=64
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    restored_tokens = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.start == len(restored_tokens[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored_tokens[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert list(restored_tokens.values()) == [
        pack_ids([*ids_of(text), 0]) for text in texts
    ]
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_packing(
        [piece.length for piece in pieces], 64
    )
    repacked_df = pack_pieces(
        packed_df.repartition(3).selectExpr("*", "'other' AS rank"), capacity=64
    )
    assert sorted(repacked_df.drop("rank").collect()) == pieces


def test_packs_all_edge_case_rows(spark, encoder, ids_of):
    pieces = pack_pieces(
        tokenize_and_chunk(make_edge_case_documents(spark), encoder.encode, 0)
    ).collect()
    expected_token_counts = Counter()
    actual_token_counts = Counter()
    sequence_lengths = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected_token_counts[doc_id] += len(ids_of(text)) + 1
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        actual_token_counts[piece.doc_id] += piece.length
    assert (
        actual_token_counts == expected_token_counts
        and max(sequence_lengths.values()) == 2048
    )


def test_handles_empty_input(spark, encoder):
    assert (
        pack_pieces(
            tokenize_and_chunk(make_documents_df(spark, []), encoder.encode, 0)
        ).collect()
        == []
    )
