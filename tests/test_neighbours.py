"""Test nearest-neighbour search, SMOTE and k-NN mutual information against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest

from staycast.operators import relevance
from staycast.queries import features, resampling
from staycast.runtime import create_local_df
from staycast.schemas import PASS_THROUGH_COLUMNS
from tests.support import read_table_records


def create_points_df(spark, matrix, labels=None):
    labels = labels or [1] * len(matrix)
    rows = [
        {"id": n, "label": labels[n], "features": list(map(float, point))}
        for n, point in enumerate(matrix)
    ]
    return create_local_df(spark, rows, "id bigint, label int, features array<double>")


def compute_fifth_neighbour_distances(points):
    matrix = np.array(list(points.values()))
    return {
        key: np.sort(np.linalg.norm(matrix - point, axis=1))[5]
        for key, point in points.items()
    }


@pytest.fixture(scope="module")
def minority(tables_dir):
    high_occupancy_ids = {
        row["listing_id"]
        for row in read_table_records(tables_dir, "occupancy_labels")
        if row["high_occupancy"]
    }
    return {
        row["listing_id"]: np.array(
            [
                value or 0
                for name, value in row.items()
                if name not in PASS_THROUGH_COLUMNS
            ]
        )
        for row in read_table_records(tables_dir, "encoded_rows")
        if row["split"] == "train" and row["listing_id"] in high_occupancy_ids
    }


def test_neighbour_search_is_exact_for_small_class(spark, tables_dir, minority):
    pairs = resampling.minority_neighbours(spark, tables_dir).collect()
    assert (
        len({(pair.listing_id, pair.neighbour_id) for pair in pairs})
        == len(pairs)
        == 5 * len(minority)
    )
    fifth_neighbour_distances = {
        pair.listing_id: pair.distance for pair in pairs if pair.neighbour_no == 5
    }
    assert fifth_neighbour_distances == pytest.approx(
        compute_fifth_neighbour_distances(minority)
    )


def test_smote_balances_classes_and_interpolates_between_neighbours(
    spark, tables_dir, minority
):
    rows = resampling.smote_oversample(spark, tables_dir).collect()
    class_counts = Counter(row.high_occupancy for row in rows)
    synthetic_rows = [row for row in rows if row.copy_no]
    assert class_counts[0] == class_counts[1] == len(minority) + len(synthetic_rows)

    fifth_neighbour_distances = compute_fifth_neighbour_distances(minority)
    copy_counts = Counter(row.listing_id for row in synthetic_rows)
    for row in synthetic_rows:
        origin = minority[row.listing_id]
        neighbour = minority[row.neighbour_id]
        assert (
            row.listing_id != row.neighbour_id
            and math.dist(origin, neighbour)
            <= fifth_neighbour_distances[row.listing_id] + 1e-9
        )
        assert 0 <= row.fraction < 1 and row.features == pytest.approx(
            origin + row.fraction * (neighbour - origin)
        )
    assert {(row.listing_id, row.copy_no) for row in synthetic_rows} == {
        (listing_id, copy_index + 1)
        for listing_id, n in copy_counts.items()
        for copy_index in range(n)
    }
    assert np.mean([row.fraction for row in synthetic_rows]) == pytest.approx(
        0.5, abs=0.05
    )
    assert len(copy_counts) / len(minority) == pytest.approx(
        1 - math.exp(-len(synthetic_rows) / len(minority)), abs=0.05
    )


def brute_force_mutual_information(values, labels, k=3):
    harmonic = np.concatenate([[0, 0], np.cumsum(1 / np.arange(1, len(values)))])
    total = 0
    for value, label in zip(values, labels, strict=True):
        distances = np.abs(values - value)
        same_class = labels == label
        within_radius = (
            distances <= np.sort(distances[same_class])[min(k, same_class.sum() - 1)]
        )
        total += (
            harmonic[(within_radius & same_class).sum() - 1]
            - harmonic[same_class.sum()]
            - harmonic[within_radius.sum() - 1]
        )
    return max(harmonic[len(values)] + total / len(values), 0)


@pytest.mark.usefixtures("many_partitions")
def test_knn_mutual_information_matches_brute_force_across_window_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(relevance, "WINDOW_ROWS", 16)
    rng = np.random.default_rng(4)
    labels = (rng.random(400) < 0.3).astype(int)
    informative_values = rng.normal(2 * labels)
    columns = {
        "telling": informative_values,
        "noise": rng.normal(size=400),
        "tied": np.rint(4 * informative_values),
        "indicator": 1.0 * (informative_values > 1),
        "constant": np.ones(400),
        "gappy": np.where(np.arange(400) < 12, informative_values, np.nan),
    }
    rows = [
        {
            "label": int(labels[n]),
            **{name: column[n] for name, column in columns.items()},
        }
        for n in range(400)
    ]
    feature_names = [*columns, "blank"]
    schema = "label int, " + ", ".join(f"{name} double" for name in feature_names)
    df = create_local_df(spark, rows, schema).replace(np.nan, None)

    gains = {
        row.input_name: row.gain
        for row in relevance.knn_mutual_information(
            df, feature_names, "label"
        ).collect()
    }
    expected = {
        name: brute_force_mutual_information(x[~np.isnan(x)], labels[~np.isnan(x)])
        for name, x in columns.items()
    }
    assert gains == pytest.approx(expected | {"blank": 0}, abs=1e-7)
    assert gains["telling"] > 0.2 > 0.05 > gains["noise"]


def test_binned_and_knn_mutual_information_agree(spark, tables_dir):
    binned_gains = dict(
        features.information_gain(spark, tables_dir)
        .select("input_name", "gain")
        .collect()
    )
    knn_gains = dict(
        features.information_gain_neighbours(spark, tables_dir)
        .select("input_name", "gain")
        .collect()
    )
    assert knn_gains == pytest.approx(binned_gains, abs=0.04)
