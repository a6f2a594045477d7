"""Tests for CRF marginals against brute-force enumeration, and for toxicity scores on held-out texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm.crf import forward_backward, tokenize
from staycast.llm.toxicity import (
    drop_toxic,
    fit_span_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from staycast.llm.weak_labels import SPANS_TYPE
from staycast.runtime import create_local_df
from tests.llm.corpus import (
    TOXIC_WORDS,
    LONG_TEXT,
    check_and_index_by_id,
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    insert_toxic_words,
)

N_TRAIN = 300


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    clean_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    return [
        insert_toxic_words(rng, text) if doc_id % 5 == 0 else text
        for doc_id, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(N_TRAIN)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, [*texts, None])),
        make_labels_df(spark, labels),
    )


@pytest.mark.parametrize("length", [0, 1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(length):
    emissions, transitions = np.random.default_rng(length).normal(0, 3, (2, length))
    transitions[::4] = 0
    tags = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ emissions + pairs @ transitions)
    unary_marginals, pairwise_marginals = forward_backward(emissions, transitions)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    emissions = np.random.default_rng(1).choice([-500.0, 500.0], 200_001)
    unary_marginals, _ = forward_backward(
        emissions, np.append(0, np.full(200_000, 4.0))
    )
    assert ((unary_marginals > 0.5) == (emissions > 0)).all()


def test_tokens_have_character_offsets_and_case_insensitive_features():
    tokens = tokenize(pa.array(["", "“Été” — İyi,x", "été"]))
    assert tokens.offsets.tolist() == [0, 0, 3, 4]
    assert (tokens.starts.tolist(), tokens.ends.tolist()) == (
        [1, 8, 12, 0],
        [4, 11, 13, 3],
    )
    assert (tokens.features[:, 0] == tokens.features[:, 3]).all()


def test_classifies_held_out_documents_and_detects_toxic_spans(spark, texts, model):
    held_out = texts[N_TRAIN:]
    for row in score_toxicity(make_documents_df(spark, held_out), model).collect():
        text = held_out[row.doc_id]
        assert row.predicted == (row.doc_id % 5 == 0)
        tagged_words = " ".join(
            text[span.start : span.end] for span in row.spans
        ).split()
        assert tagged_words == [word for word in text.split() if word in TOXIC_WORDS]


def test_tagger_learns_context_from_labeled_spans(spark):
    rows = [
        {"text": "what a rotten turnip he is", "spans": [{"start": 7, "end": 20}]},
        {"text": "what a fine turnip it is", "spans": []},
        {"text": "a turnip it is", "spans": None},
        {"text": None, "spans": [None]},
    ]
    tagger = fit_span_tagger(
        create_local_df(spark, rows * 100, f"text string, spans {SPANS_TYPE}")
    )
    tags = (
        tagger.marginals(tokenize(pa.array(["a rotten turnip", "a fine turnip"]))) > 0.5
    )
    assert tags.tolist() == [False, True, True, False, False, False]


def test_detects_span_at_end_of_long_text(spark, model):
    result = score_toxicity(
        make_documents_df(spark, [f"{LONG_TEXT} Blorg!"]), model
    ).first()
    assert tuple(result.spans[-1]) == (len(LONG_TEXT) + 1, len(LONG_TEXT) + 6)


def test_edge_case_rows_are_non_toxic_and_pass_filter_unchanged(spark, model):
    docs_df = make_edge_case_documents(spark)
    assert all(
        0 <= row.score < 0.5 and not row.spans
        for row in check_and_index_by_id(score_toxicity(docs_df, model)).values()
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert not any(
        row.predicted
        for row in check_and_index_by_id(
            score_toxicity(make_edge_case_documents(spark), empty_model)
        ).values()
    )
