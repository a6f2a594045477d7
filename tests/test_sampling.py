"""Tests for splits, folds, samples and permutations: exact sizes, randomness and independence from partitioning."""

from collections import Counter

import numpy as np
import pytest

from staycast.operators import sampling
from staycast.queries import predictions, resampling
from tests.support import assert_same_records, collect_records, read_table_records


def create_labelled_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id + 9007199254740993 AS id", "int(id % 5 = 0) AS label"
    )


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({0: 8, 1: 2}, {0: 2, 1: 1}),
        ({0: 70, 1: 30}, {0: 21, 1: 9}),
        ({1: 1}, {1: 1}),
        ({0: 99, 1: 1}, {0: 30, 1: 0}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(counts, quotas):
    assert sampling.allocate_class_quotas(counts, 0.3) == quotas


@pytest.mark.parametrize(
    ("n_rows", "n_test"),
    [(0, {}), (1, {1: 1}), (10, {0: 2, 1: 1}), (50_001, {0: 12_001, 1: 3000})],
)
def test_stratified_split_has_exact_sizes(spark, n_rows, n_test):
    rows = sampling.stratified_split(
        create_labelled_df(spark, n_rows), "id", "label", 0.3
    ).collect()
    assert len({row.id for row in rows}) == len(rows) == n_rows
    assert Counter(row.label for row in rows if row.split == "test") == n_test


@pytest.mark.parametrize("n_rows", [3, 1013])
def test_folds_are_balanced_per_class_and_overall(spark, n_rows):
    rows = sampling.stratified_folds(
        create_labelled_df(spark, n_rows), "id", "label", 5
    ).collect()
    assert len(rows) == n_rows
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = [
            sum(row.fold == fold and row.label in labels for row in rows)
            for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    ("operator", "arguments", "outcome"),
    [
        (sampling.stratified_split, ("label", 0.3), "int(split = 'test')"),
        (sampling.stratified_folds, ("label", 5), "fold"),
        (sampling.sample_ids, (2000,), "sample_no"),
        (sampling.pair_with_donors, ("label", 1), "donor_id % 100000"),
    ],
)
def test_sampling_depends_on_seed_not_partitioning_or_id_order(
    spark, operator, arguments, outcome
):
    def apply_operator(df, seed):
        return operator(df, "id", *arguments, seed=seed).selectExpr(
            "id", f"{outcome} AS drawn"
        )

    labelled_df = create_labelled_df(spark, 4000)
    baseline = sorted(apply_operator(labelled_df, 1).collect())
    assert (
        sorted(
            apply_operator(
                labelled_df.repartition(11).sortWithinPartitions("label"), 1
            ).collect()
        )
        == baseline
    )
    assert sorted(apply_operator(labelled_df, 2).collect()) != baseline
    assert (
        abs(np.corrcoef(range(len(baseline)), [row.drawn for row in baseline])[0, 1])
        < 0.08
    )


@pytest.mark.parametrize("limit", [0, 10_001])
def test_sample_ids_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="limit"):
        sampling.sample_ids(spark.range(5), "id", limit)


def test_unshuffled_sample_returns_distinct_ids_in_order(spark):
    ids_df = spark.range(6).selectExpr("nullif(id % 3, 1) AS id")
    assert_same_records(
        collect_records(sampling.sample_ids(ids_df, "id", shuffle=False)),
        [{"sample_no": 1, "id": 0}, {"sample_no": 2, "id": 2}],
    )


def test_sampled_ids_are_numbered_consecutively(spark, tables_dir):
    sample = predictions.sample_available_ids(spark, tables_dir).collect()
    available_ids = {
        row["listing_id"] for row in read_table_records(tables_dir, "encoded_rows")
    }
    assert sorted(row.sample_no for row in sample) == list(range(1, 501))
    assert len({row.listing_id for row in sample} & available_ids) == 500


def test_each_repeat_is_a_distinct_permutation_of_the_full_column(spark, tables_dir):
    encoded_records = read_table_records(tables_dir, "encoded_rows")
    prices = {
        row["listing_id"]: row["price"]
        for row in encoded_records
        if row["split"] == "train"
    }
    rows = resampling.permute_feature(spark, tables_dir).collect()
    assert all(
        (row.price, row.shuffled_price)
        == (prices[row.listing_id], prices[row.donor_id])
        for row in rows
    )
    expected_keys = sorted(
        (repeat, listing_id) for repeat in range(10) for listing_id in prices
    )
    assert sorted((row.repeat_no, row.listing_id) for row in rows) == expected_keys
    assert sorted((row.repeat_no, row.donor_id) for row in rows) == expected_keys
    assert len({(row.listing_id, row.donor_id) for row in rows}) > 0.99 * len(rows)


def test_folds_cover_exactly_the_labelled_train_rows(spark, tables_dir):
    folds_df = resampling.stratified_folds(spark, tables_dir)
    weights_df = resampling.class_weights(spark, tables_dir)
    assert_same_records(
        collect_records(folds_df.drop("fold")),
        collect_records(weights_df.drop("weight")),
    )


@pytest.mark.parametrize("n_rows", [0, 30, 5000])
def test_sample_bottom_k_matches_full_sort(spark, n_rows):
    df = spark.range(n_rows).selectExpr("xxhash64(id) AS draw")
    assert (
        sampling.sample_bottom_k(df, n_rows, "draw", 40).collect()
        == sorted(df.collect())[:40]
    )
