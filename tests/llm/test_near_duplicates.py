"""Tests for similarity sketches, connected components and near-duplicate detection against brute-force results."""

import itertools
import random
import re
import string

import numpy as np
import pytest

from staycast.llm import near_duplicates
from staycast.llm.components import connected_components
from staycast.llm.near_duplicates import (
    SimilarityParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from staycast.llm.similarity_sketch import sketch_sets
from staycast.runtime import create_local_df, materialize
from tests.llm.corpus import (
    LONG_TEXT,
    check_and_index_by_id,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word_ids = itertools.count()

    def make_unique_words(n):
        return [f"w{next(word_ids)}" for _ in range(n)]

    def replace_random_words(words, n_edits):
        edit_indices = rng.sample(range(len(words)), n_edits)
        return [
            rng.choice("xy") if index in edit_indices else word
            for index, word in enumerate(words)
        ]

    base_words = make_unique_words(150)
    shared_prefix = make_unique_words(80)
    chain_words = make_unique_words(500)
    threshold_words = make_unique_words(104)
    groups = [
        [replace_random_words(base_words, rng.randint(0, 6)) for _ in range(150)],
        [shared_prefix + make_unique_words(rng.randint(1, 60)) for _ in range(80)],
        [chain_words[start : start + 100] for start in range(0, 400, 7)],
        [threshold_words, threshold_words[:89], threshold_words[16:]],
        [make_unique_words(rng.randint(1, 60)) for _ in range(40)],
    ]
    corpus = [" ".join(words) for group in groups for words in group]
    corpus += [
        "One Two",
        "one\x0btwo\r\n",
        "two one",
        "É x",
        "é x",
        "one\xa0two",
        "a a a a a",
        "a a a a a a a",
    ]
    corpus += ["copy"] * 150
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(50, 3 * size), dtype=np.uint64
    )
    pairs = np.hstack([elements[:, : 2 * size], elements[:, size:]])
    sketches = sketch_sets(pairs.ravel(), np.arange(101) * 2 * size, n_bins=256)
    jaccard_estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert (sketches >> 48 < 512).all()
    assert abs(
        jaccard_estimates.mean() - 1 / 3
    ) < 0.015 and jaccard_estimates.std() < 1.3 * np.sqrt(2 / 9 / 256)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "similarity", [SimilarityParams(), SimilarityParams(percent=85, block_documents=24)]
)
def test_components_match_brute_force_comparison(
    spark, texts, similarity, monkeypatch, capsys
):
    def check_plan_and_materialize(df):
        df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") <= 1
        return materialize(df)

    monkeypatch.setattr(near_duplicates, "materialize", check_plan_and_materialize)
    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in enumerate(
            reference_connected_components(len(shingle_sets), edges)
        )
    ]
    assert (
        sorted(
            find_near_duplicates(make_documents_df(spark, texts), similarity).collect()
        )
        == expected
    )


def test_shuffled_chain_nodes_map_to_their_component_root(spark):
    nodes = random.Random(80).sample(range(40), 40)
    edges = [
        *itertools.pairwise(nodes[:30]),
        *itertools.pairwise(nodes[30:]),
        (3, 3),
        (nodes[1], nodes[0]),
    ]
    components_df = connected_components(
        create_local_df(spark, ({"a": a, "b": b} for a, b in edges), "a int, b int")
    )
    assert sorted(components_df.collect()) == [
        (node, root)
        for node, root in enumerate(reference_connected_components(40, edges))
        if node != root
    ]


def test_edge_case_rows_form_singleton_components(spark):
    rows_by_id = check_and_index_by_id(
        find_near_duplicates(
            make_edge_case_documents(spark), SimilarityParams(percent=100)
        )
    )
    assert all(
        row.kept and row.component_id == doc_id for doc_id, row in rows_by_id.items()
    )
    assert [rows_by_id[doc_id].n_shingles for doc_id in (1, 2, 3, -(2**63))] == [
        0,
        0,
        0,
        1,
    ]
    assert rows_by_id[2**63 - 1].n_shingles == len(shingles(LONG_TEXT))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    truncated_text = LONG_TEXT[: len(LONG_TEXT) * 2 // 3]
    variants_df = make_documents_df(
        spark, [(8, f"New {LONG_TEXT}"), (9, truncated_text)]
    )
    docs_df = make_edge_case_documents(spark).union(
        with_conflicting_columns(variants_df)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row in docs_df.collect() if row.doc_id != 2**63 - 1}
    assert sorted(deduplicated_df.collect(), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
