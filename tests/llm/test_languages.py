"""Tests for prediction by partial matching (PPM) code lengths and language identification on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm.languages import fit_language_model, identify_languages
from staycast.llm.ppm import compute_code_lengths
from staycast.runtime import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    check_and_index_by_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ko", "la", "mü", "ran", "to", "sche"),
    "cc": ("да", "ни", "сто", "ре"),
}
NGRAM_ORDER = 3


def make_labelled_df(spark, pairs):
    return create_local_df(
        spark,
        ({"lang": lang, "text": text} for lang, text in pairs),
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    return [
        (lang, generate_text(rng, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(12)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    edge_cases = [(None, "unlabelled"), ("aa", None), ("empty", "")]
    return fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, training + edge_cases)),
        NGRAM_ORDER,
    )


def reference_surprisal_bits(training_texts, text):
    def extract_ngrams(sample):
        padded = b" " * NGRAM_ORDER + sample.encode()
        return [
            (padded[i - NGRAM_ORDER : i], padded[i])
            for i in range(NGRAM_ORDER, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(NGRAM_ORDER + 1):
            counts_by_context[context[start:]][byte] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(NGRAM_ORDER + 1):
            counts = counts_by_context[context[start:]]
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = (
                escape_prob * len(counts) / total if counts else escape_prob
            ), excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*ngram)) for ngram in extract_ngrams(text)
    )


def test_code_lengths_match_reference_ppm_with_exclusion(training, model):
    texts = ["", "k", "Kalo mirentu.", "Даре schemü ☃ zzz", training[0][1]]
    expected = [
        [
            reference_surprisal_bits(
                [sample for label, sample in training if label == lang], text
            )
            for lang in LANGUAGES
        ]
        for text in texts
    ]
    assert model.text_bits(pa.array(texts)) == pytest.approx(np.array(expected))


def count_ngrams(model):
    return sum(len(level.ngrams) for tree in model.trees.values() for level in tree)


def test_rare_ngrams_are_not_pruned_within_size_limit(spark):
    texts = ["kalo " * 50_000, "quiz"]
    docs_df = make_labelled_df(spark, [("aa", text) for text in texts])
    capped_model = fit_language_model(
        docs_df,
        NGRAM_ORDER,
        max_ngrams=count_ngrams(fit_language_model(docs_df, NGRAM_ORDER)),
    )
    assert capped_model.text_bits(pa.array(["quiz"]))[0, 0] == pytest.approx(
        reference_surprisal_bits(texts, "quiz")
    )


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark, training):
    pruned_model = fit_language_model(
        make_labelled_df(spark, training), NGRAM_ORDER, max_ngrams=1200
    )
    assert 0 < count_ngrams(pruned_model) <= 1200
    for context in (b" ka", b"str", b"xyz"):
        continuations = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(
            -compute_code_lengths(pruned_model.trees["aa"], continuations)
        ).sum() == pytest.approx(1)


def test_identifies_language_of_short_held_out_texts(spark, model):
    rng = random.Random(60)
    expected = list(LANGUAGES) * 20
    docs_df = make_documents_df(
        spark, [generate_text(rng, 4, LANGUAGES[lang]) for lang in expected]
    )
    predictions = sorted(identify_languages(docs_df, model).collect())
    assert [row.lang_pred for row in predictions] == expected and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows_by_id = check_and_index_by_id(
        identify_languages(make_edge_case_documents(spark), model)
    )
    assert {rows_by_id[doc_id][1:] for doc_id in (1, 2, 3, -(2**63))} == {
        ("und", 0.0, None)
    }
    assert {rows_by_id[doc_id].lang_pred for doc_id in (4, None, 2**63 - 1)} == {"aa"}


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("zz", "same text"), ("yy", "same text")])
    )
    assert identify_languages(
        make_documents_df(spark, ["some text"]), tied_model
    ).first()[1:3] == ("yy", 0.5)


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, ["text"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
