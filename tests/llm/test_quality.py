"""Tests for text statistics, boosted trees and the quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm.boosting import BoostingParams, fit_trees, sigmoid
from staycast.llm.quality import drop_low_quality, fit_quality_model, score_quality
from staycast.llm.text_statistics import (
    build_statistics_matrix,
    compute_text_statistics,
)
from tests.llm.corpus import (
    check_and_index_by_id,
    make_documents_df,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

N_TRAIN = 200


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(300)]
    return [
        (make_low_quality_text(rng, text), 0) if index % 4 == 0 else (text, 1)
        for index, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(corpus[:N_TRAIN])] + [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [text for text, _ in corpus])
    )
    return fit_quality_model(docs_df, make_labels_df(spark, labels))


def test_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array(["go", "Go go | 42.\nGo go | 42.\nÉté"])
    )
    actual = {name: values[1] for name, values in statistics.items()}
    assert (actual["characters"], actual["words"], actual["lines"]) == (27, 9, 3)
    assert [
        actual[f"{kind}_share"] * 27 for kind in ("capital", "digit", "symbol")
    ] == pytest.approx([3, 4, 2])
    assert [
        actual[f"{kind}_share"] * 9 for kind in ("stutter", "top_word", "repeated_word")
    ] == pytest.approx([2, 4, 5])
    assert (
        actual["repeated_line_share"],
        actual["finished_line_share"],
    ) == pytest.approx((1 / 3, 2 / 3))


def test_statistics_are_independent_of_other_texts_in_batch(corpus):
    texts = ["", corpus[0][0], "", "one", corpus[1][0], ""]
    unbatched_stats = np.vstack(
        [build_statistics_matrix(pa.array([text])) for text in texts]
    )
    assert (
        build_statistics_matrix(pa.array(["cut off", *texts])[1:]) == unbatched_stats
    ).all() and not unbatched_stats[0].any()


def test_trees_learn_xor_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    trees = fit_trees(
        features[:2500], labels[:2500], BoostingParams(n_trees=30, depth=3)
    )

    def get_leaf_value(row, tree, node=0):
        if node >= 7:
            return trees.leaves[tree, node - 7]
        return get_leaf_value(
            row,
            tree,
            2 * node
            + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            ),
        )

    scores = trees.probabilities(features[2500:])
    leaf_sums = np.array(
        [
            sum(get_leaf_value(row, tree) for tree in range(30))
            for row in features[2500:]
        ]
    )
    assert scores == pytest.approx(sigmoid(trees.base + leaf_sums))
    assert ((scores > 0.5) == labels[2500:]).mean() > 0.97


def test_classifies_held_out_documents_correctly(spark, corpus, model):
    predictions = sorted(
        score_quality(
            make_documents_df(spark, [text for text, _ in corpus[N_TRAIN:]]), model
        ).collect()
    )
    assert [row.predicted for row in predictions] == [
        label for _, label in corpus[N_TRAIN:]
    ]


def test_edge_case_rows_are_scored_and_filtered(spark, model):
    docs_df = make_edge_case_documents(spark)
    rows_by_id = check_and_index_by_id(score_quality(docs_df, model))
    assert (
        rows_by_id[1].score == rows_by_id[2].score
        and rows_by_id[None].score == rows_by_id[4].score > 0.5
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    assert drop_low_quality(docs_df, model).collect() == [
        row for row in docs_df.collect() if rows_by_id[row.doc_id].predicted
    ]


def test_handles_empty_input(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        score_quality(make_documents_df(spark, ["anything"]), empty_model).first().score
        == 0.5
    )
