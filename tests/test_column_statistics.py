"""Edge-case tests for imputation, profiling and encoding on small tables."""

import json
import random
from dataclasses import asdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycast.functions.text import MISSING_MARKERS
from staycast.listings.cleaning import parse_and_fill_rows
from staycast.listings.rules import MEDIAN_COLUMNS
from staycast.operators.columns import numeric_columns, rename_if_present, text_columns
from staycast.operators.encoding import Encoder, fit_encoder, compute_scaler_statistics
from staycast.operators.imputation import MEAN, MEDIAN, MODE, collect_fill_values
from staycast.operators.profiling import (
    approximate_distinct_counts,
    coerce_numeric,
    content_digest,
    null_shares,
)
from staycast.queries.cleaning import approx_imputation_medians
from staycast.queries.metadata import approx_category_counts
from staycast.runtime import create_local_df
from staycast.sources.tables import read_table
from tests.support import collect_records, read_table_records


def create_df_from_columns(spark, schema, *columns):
    names = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark,
        [dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True)],
        schema,
    )


def test_fill_values_interpolate_break_ties_and_allow_all_null_columns(spark):
    df = create_df_from_columns(
        spark,
        "even double, odd double, huge double, tied string, blank double",
        [1.0, 2.0, 4.0, 10.0, None],
        [9.0, 1.0, 1.0, 5.0, 7.0],
        [1e300, 3e300, None, None, None],
        ["b", "B", "b", "B", None],
        [None] * 5,
    )
    fill_values = collect_fill_values(
        df, {"even": MEDIAN, "odd": MEDIAN, "huge": MEAN, "tied": MODE, "blank": MEDIAN}
    )
    assert fill_values == {
        "even": 3.0,
        "odd": 5.0,
        "huge": 2e300,
        "tied": "B",
        "blank": None,
    }
    assert collect_fill_values(df, {"blank": MEAN}) == {"blank": None}


@pytest.mark.usefixtures("many_partitions")
def test_mean_is_bitwise_identical_across_row_orders(spark):
    rng = random.Random(2)
    numbers = [rng.uniform(0, 5) for _ in range(5000)]
    dfs = (
        create_df_from_columns(spark, "x double", values)
        for values in (numbers, sorted(numbers))
    )
    means = {collect_fill_values(df, {"x": MEAN})["x"] for df in dfs}
    assert list(means) == [pytest.approx(np.mean(numbers), rel=1e-14)]


def test_null_shares_keeps_90_percent_null_column_and_ignores_duplicates(spark):
    df = create_df_from_columns(
        spark,
        "id int, most int, all int",
        [*range(10), 9],
        [1] + [None] * 10,
        [None] * 11,
    )
    null_stats = null_shares(df, ["most", "all"], ["id"]).collect()
    profile = {row.column_name: (row.n_null, row.dropped) for row in null_stats}
    assert profile == {"most": (9, False), "all": (10, True)}


def test_column_is_coerced_only_if_all_values_are_numeric(spark):
    columns = ["9007199254740993", None], ["1", "2.5"], ["1", "two"]
    coerced_df = coerce_numeric(
        create_df_from_columns(spark, "a string, b string, c string", *columns),
        ["a", "b", "c"],
    )
    assert collect_records(coerced_df) == [
        {"a": 2**53 + 1, "b": 1.0, "c": "1"},
        {"a": None, "b": 2.5, "c": "two"},
    ]
    assert (numeric_columns(coerced_df), text_columns(coerced_df)) == (
        ["a", "b"],
        ["c"],
    )


def test_rename_does_not_create_duplicate_column(spark):
    df = create_df_from_columns(spark, "id int, listing_id int", [1], [2])
    assert rename_if_present(df, "id", "listing_id").columns == ["id", "listing_id"]


def test_content_digest_ignores_row_order_and_detects_changes(spark):
    def compute_digest(*columns):
        return (
            create_df_from_columns(spark, "a string, b string", *columns)
            .selectExpr(content_digest(["a", "b"]))
            .first()[0]
        )

    original = compute_digest(["x", "y"], [None, "z"])
    assert compute_digest(["y", "x"], ["z", None]) == original
    moved = compute_digest([None, "y"], ["x", "z"])
    changed = compute_digest(["x", "y"], [None, "Z"])
    assert (
        len(
            {
                original,
                moved,
                changed,
                compute_digest(["x", "y", "y", "y"], [None, "z", "z", "z"]),
            }
        )
        == 4
    )


def test_scaler_handles_constant_shifted_and_all_null_features(spark):
    columns = [0.1] * 30, [1e9 + n % 2 for n in range(30)], [None] * 30
    df = create_df_from_columns(
        spark, "flat double, far double, blank double", *columns
    ).repartition(7)
    all_null_stats, shifted_stats, constant_stats = sorted(
        compute_scaler_statistics(df, df.columns).collect()
    )
    assert (constant_stats.mean, constant_stats.std, constant_stats.scale) == (
        0.1,
        0.0,
        1.0,
    )
    assert shifted_stats.std == pytest.approx(0.5)
    assert tuple(all_null_stats) == ("blank", 0, None, None, None)


def test_deserialized_encoder_maps_first_unseen_and_null_categories_to_zeros(spark):
    train_df = create_df_from_columns(
        spark, "x double, kind string", [1.0, 3.0, None], ["Loft", "flat", "it's `odd`"]
    )
    encoder = Encoder(
        **json.loads(json.dumps(asdict(fit_encoder(train_df, ["x"], ["kind"]))))
    )
    test_df = create_df_from_columns(
        spark,
        "x double, kind string",
        [4.0, None, 2.0, 2.0],
        ["it's `odd`", "Loft", "Flat", None],
    )
    assert encoder.to_columns(test_df, []).columns == [
        "x",
        "kind_flat",
        "kind_it's `odd`",
    ]
    encoded = [row.features for row in encoder.to_array(test_df, []).collect()]
    assert encoded == [[2, 0, 1], [None, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_categories_with_the_same_slug_share_an_indicator(spark):
    df = create_df_from_columns(
        spark, "kind string", ["Cabin", "Entire flat", "entire/flat"]
    )
    encoded_df = fit_encoder(df, [], ["kind"], slug_indicators=True).to_columns(df, [])
    assert collect_records(encoded_df) == [
        {"kind_entire_flat": value} for value in (0, 1, 1)
    ]


def test_approx_medians_have_bounded_rank_error(spark, tables_dir):
    pdf = parse_and_fill_rows(
        read_table(spark, tables_dir, "listings"), MEDIAN_COLUMNS
    ).toPandas()
    estimates = approx_imputation_medians(spark, tables_dir).collect()
    assert tuple(row.column_name for row in estimates) == MEDIAN_COLUMNS
    for name, n, median in estimates:
        assert n == pdf[name].count()
        assert max((pdf[name] < median).sum(), (pdf[name] > median).sum()) <= 0.501 * n


def test_approx_distinct_counts_are_within_tolerance(spark, tables_dir):
    listings = read_table_records(tables_dir, "listings")
    estimates = approx_category_counts(spark, tables_dir).collect()
    assert len(estimates) == 36
    for name, n_values, estimate in estimates:
        values = [
            row[name] for row in listings if row[name] not in (None, *MISSING_MARKERS)
        ]
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_distinct_count_ignores_duplicates_order_and_partitioning(spark):
    base_df = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS many", "string(id % 900) AS few"
    )
    variants = [
        base_df,
        base_df.sortWithinPartitions("many"),
        base_df.union(base_df).repartition(5),
    ]
    estimates = (
        approximate_distinct_counts(df, base_df.columns).select("approx_distinct")
        for df in variants
    )
    assert len({tuple(estimate_df.collect()) for estimate_df in estimates}) == 1


def test_indicators_are_matched_by_name_in_training_and_serving(spark):
    df = create_df_from_columns(
        spark, "city string", ["BUENOS AIRES", "Buenos Aires", "Lima"]
    )
    encoder = fit_encoder(df, [], ["city"], slug_indicators=True)
    assert [row.features for row in encoder.to_array(df, []).collect()] == [
        [1, 0],
        [1, 0],
        [0, 1],
    ]
    serving_df = encoder.to_model_inputs(
        df, [], ["city_lima", "unknown", "city_buenos_aires"]
    )
    assert [row.features for row in serving_df.collect()] == [
        [0, 0, 1],
        [0, 0, 1],
        [1, 0, 0],
    ]


def test_high_cardinality_column_is_encoded_and_written(spark, workspace):
    train_df = spark.range(10_002, numPartitions=1).selectExpr(
        "format_string('c%05d', id) AS city"
    )
    encoder = fit_encoder(train_df, [], ["city"])
    subset_df = train_df.where("city IN ('c00000', 'c00001', 'c10001')")
    nonzero_indices = [
        np.flatnonzero(row.features).tolist()
        for row in encoder.to_array(subset_df, []).collect()
    ]
    assert nonzero_indices == [[], [0], [10_000]]
    workspace.table("wide").replace(encoder.to_columns(subset_df, []))
    written = pq.read_table(
        workspace.table("wide").current().path, columns=["city_c00001", "city_c10001"]
    )
    assert written.to_pydict() == {"city_c00001": [0, 1, 0], "city_c10001": [0, 0, 1]}
