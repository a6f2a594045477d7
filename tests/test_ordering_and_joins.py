"""Test that skew-resistant operators return the same results as standard windows and joins."""

import random

import pytest

from staycast.functions.randomness import random_long
from staycast.functions.sql import partition_by
from staycast.operators import joins
from staycast.operators.dedup import deduplicate_by_key, upsert
from staycast.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    add_random_row_numbers,
)
from staycast.runtime import create_local_df
from staycast.session import scoped_settings
from tests.support import assert_same_records, collect_records

pytestmark = pytest.mark.usefixtures("many_partitions")
N_ROWS = 3000


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], weights=[24, 2] + [1] * 8, k=N_ROWS)
    positions = rng.sample(range(N_ROWS), N_ROWS)
    rows = [
        {"key": key, "place": position**3, "amount": position % 7}
        for key, position in zip(keys, positions, strict=True)
    ]
    return create_local_df(
        spark, rows, "key string, place bigint, amount bigint"
    ).repartition(8)


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_running_totals_match_standard_window_and_distribute_hot_key(skewed):
    expected_df = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key ORDER BY place) - amount AS amount_before",
        "sum(amount) OVER (PARTITION BY key) AS amount_total",
    )
    actual_df = add_running_totals(skewed, ["key"], ["place"], ["amount"])
    assert_same_records(collect_records(actual_df), collect_records(expected_df))
    assert get_max_partition_size(actual_df) < N_ROWS / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_standard_window(skewed, keys):
    expected_df = skewed.selectExpr(
        "*", f"row_number() OVER ({partition_by(keys)} ORDER BY place) - 1 AS n"
    )
    assert_same_records(
        collect_records(add_row_numbers(skewed, keys, ["place"], "n")),
        collect_records(expected_df),
    )


@pytest.mark.parametrize("n_partitions", ["1", "37"])
def test_random_row_numbers_match_standard_window_for_any_partition_count(
    spark, skewed, n_partitions
):
    random_sort_key = random_long("test", 1, "place")
    expected = collect_records(
        skewed.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY key ORDER BY {random_sort_key}) - 1 AS n",
        )
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        assert_same_records(
            collect_records(
                add_random_row_numbers(skewed, ["key"], random_sort_key, "place", "n")
            ),
            expected,
        )


def test_ordering_operators_handle_empty_input(skewed):
    assert add_running_totals(skewed.limit(0), ["key"], ["place"], ["amount"]).isEmpty()
    assert add_row_numbers(
        skewed.filter("amount > 100"), ["key"], ["place"], "n"
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_above_broadcast_limit(
    spark, skewed, monkeypatch, how
):
    lookup_rows = [{"key": key, "value": key.upper()} for key in ("hot", "a", "z")]
    lookup_df = create_local_df(spark, lookup_rows, "key string, value string")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_records(
        collect_records(joined_df), collect_records(skewed.join(lookup_df, "key", how))
    )
    assert (
        joined_df.selectExpr("key", "spark_partition_id()")
        .filter("key = 'hot'")
        .distinct()
        .count()
        > 3
    )


def test_can_broadcast_checks_byte_size_not_row_count(spark):
    assert joins.can_broadcast(spark.range(100_000))
    assert not joins.can_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000 + int(id)) AS text")
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_upsert_inserts_new_keys_and_keeps_latest_versions(
    spark, monkeypatch, broadcast_limit
):
    def create_versions_df(*pairs):
        return create_local_df(
            spark,
            [{"id": key, "version": version} for key, version in pairs],
            "id int, version int",
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    existing_df = create_versions_df((1, 5), (2, 5), (3, 5))
    updates_df = create_versions_df((2, 4), (3, 6), (3, 7), (4, 1), (4, 1))
    merged_df = upsert(
        existing_df,
        updates_df,
        ["id"],
        lambda df: deduplicate_by_key(df, ["id"], ["version DESC"]),
    )
    assert sorted(map(tuple, merged_df.collect())) == [(1, 5), (2, 5), (3, 7), (4, 1)]
