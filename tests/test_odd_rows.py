"""Test queries against their reference SQL on hand-built edge-case tables. All rows are synthetic."""

import json
import math
from datetime import datetime

import pytest

from staycast.queries import (
    cleaning,
    features,
    metadata,
    metrics,
    predictions,
    registry,
    stored_models,
)
from staycast.serving.validation import RANGES
from tests.support import (
    assert_matches_sql,
    make_listing,
    create_input_df,
    read_table_records,
    override_tables,
)
from tests.test_queries_match_sql import QUERIES_AND_SQL

LISTINGS = [
    make_listing(
        1,
        host_verifications="['email', 'Email', 'a.b `c`', 'work email', 'work_email']",
        bedrooms=1.0,
    ),
    make_listing(
        1,
        host_verifications="['email', 'Email', 'a.b `c`', 'work email', 'work_email']",
        bedrooms=1.0,
    ),
    make_listing(
        1,
        0,
        price="on request",
        bedrooms=4.0,
        host_verifications="['dropped']",
        availability_60=3,
    ),
    make_listing(
        2,
        city="<b>Buenos</b>\tAires ",
        price="$1,155",
        instant_bookable=" t",
        availability_60=12,
    ),
    make_listing(
        3,
        host_name="★",
        price="0",
        host_is_superhost="<i>f</i>",
        name="-",
        amenities='["A,B", " , ", "é"]',
    ),
    make_listing(
        4,
        picture_url="N/A",
        bathrooms_text="Half-bath",
        host_response_rate="high",
        city="Nowhere",
    ),
    make_listing(
        2**63 - 1,
        bathrooms_text="2.5 baths",
        host_since="2020-01-01",
        first_review=".",
        description="<a\n>",
    ),
]
SCORES = {
    "one row": [(1, 0.3)],
    "one class": [(0, 0.1), (0, 0.5), (0, 0.9)],
    "constant": [(0, 0.5), (1, 0.5), (1, 0.5)],
    "ends": [
        (0, 0.0),
        (1, 0.0),
        (0, 1.0),
        (1, 1.0),
        (1, 1.0),
        (0, 0.29),
        (1, 0.7),
        (None, 0.2),
        (1, math.nan),
    ],
    "crowded": [(n % 3 // 2, 0.5 + n // 2 * 1e-12) for n in range(41)],
    "nothing left": [(None, 0.4), (1, None)],
}
VALID_PAYLOAD = {name: rule.low for name, rule in RANGES.items()} | {
    "property_type": "Entire flat",
    "room_type": "Hotel room",
    "city": "Buenos Aires",
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"ids": [1], "records": [{}]',
    '{"ids": 1, "records": {}}',
]
# Alias and test AUC of each version of a model, oldest first.
MODELS = {
    "wins": [("champion", 0.7), (None, 0.9), ("challenger", 0.701)],
    "ties": [("challenger", 0.7), ("champion", 0.7)],
    "unmeasured": [("champion", 0.7), ("challenger", None), (None, 0.1)],
    "leaderless": [("challenger", 0.8)],
    "misspelt": [("Champion", 0.8), ("challenger", 0.9), (None, 0.5)],
}


def build_request_bodies(known_id):
    payload_overrides = [
        {},
        {"accommodates": 2.0, "beds": "10", "price": 90927.88, "extra": [1]},
        {
            "accommodates": 2.5,
            "beds": "1e1",
            "bedrooms": True,
            "price": 0.22,
            "latitude": 0,
            "longitude": None,
        },
        {
            "city": "buenos aires",
            "room_type": 3,
            "property_type": None,
            "instant_bookable": [1],
            "minimum_nights": 0.5,
        },
    ]
    id_lists = [
        [],
        [known_id, f" 00{known_id} ", None, 5, "x", 10**40],
        [f"{known_id}.0", -1, [known_id], True],
    ]
    record_lists = [
        [],
        [{}, {"price": "-1.5", "Price": "ignored", "beds": None}],
        [
            {"listing_id": 2**53 + 1},
            {"listing_id": "7"},
            {"listing_id": 7.5},
            {"price": 1e-7},
        ],
        [{"listing_id": None}, {}],
        [{"price": 1}, {"price": True}],
        [{"price": 1}, 5],
    ]
    return {
        "listing": [
            *MALFORMED_BODIES,
            *(
                json.dumps(VALID_PAYLOAD | overrides, indent=1)
                for overrides in payload_overrides
            ),
            json.dumps(VALID_PAYLOAD) + "}",
        ],
        "ids": [
            *MALFORMED_BODIES,
            *(json.dumps({"ids": ids}) for ids in id_lists),
            f"{{'ids': [{known_id}]}}",
        ],
        "records": [
            *MALFORMED_BODIES,
            *(json.dumps({"records": records}) for records in record_lists),
        ],
    }


@pytest.fixture(scope="module")
def odd_dir(spark, tiny_tables_dir, tmp_path_factory):
    known_id = read_table_records(tiny_tables_dir, "encoded_rows")[0]["listing_id"]
    bodies = [
        (kind, body)
        for kind, bodies in build_request_bodies(known_id).items()
        for body in bodies
    ]
    requests = [
        {"request_id": n, "request_kind": kind, "body": body}
        for n, (kind, body) in enumerate(bodies)
    ]
    scores = [
        {"run_id": run_id, "split": "test", "y_true": label, "y_score": score}
        for run_id, pairs in SCORES.items()
        for label, score in pairs
    ]
    return override_tables(
        tiny_tables_dir,
        tmp_path_factory.mktemp("odd"),
        listings=create_input_df(spark, "listings", LISTINGS),
        model_scores=create_input_df(spark, "model_scores", scores),
        api_requests=create_input_df(spark, "api_requests", requests * 2),
    )


@pytest.fixture(scope="module")
def other_models_dir(spark, tiny_tables_dir, tmp_path_factory):
    """Return a tables directory with an edge-case registry that has no versions of the production model."""
    finished_run_fields = {
        "run_kind": "challenger",
        "run_status": "finished",
        "started_at": datetime(2025, 1, 1),
    }
    versions = [
        {
            "model_name": name,
            "model_version": 9 + n,
            "run_id": f"{name}{n}",
            "model_alias": alias,
            "test_auc": auc,
        }
        for name, history in MODELS.items()
        for n, (alias, auc) in enumerate(history)
    ]
    unregistered_runs = [
        {"model_name": "new", "run_id": "first"},
        {"model_name": "wins", "run_id": "z"},
    ]
    return override_tables(
        tiny_tables_dir,
        tmp_path_factory.mktemp("models"),
        model_versions=create_input_df(spark, "model_versions", versions),
        training_runs=create_input_df(
            spark,
            "training_runs",
            [run | finished_run_fields for run in versions + unregistered_runs],
        ),
    )


def get_module_queries(*modules):
    return [
        query
        for query in QUERIES_AND_SQL
        if query.__module__ in {module.__name__ for module in modules}
    ]


@pytest.mark.parametrize(
    "query",
    [
        *get_module_queries(cleaning, metadata, metrics, predictions),
        features.class_balance,
    ],
)
def test_query_matches_sql_on_edge_case_listings_scores_and_requests(
    spark, odd_dir, query
):
    assert_matches_sql(query(spark, odd_dir), QUERIES_AND_SQL[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        *get_module_queries(registry, predictions, stored_models),
        features.align_features,
    ],
)
def test_query_matches_sql_on_registry_without_production_champion(
    spark, other_models_dir, query
):
    assert_matches_sql(
        query(spark, other_models_dir), QUERIES_AND_SQL[query], other_models_dir
    )


def test_missing_model_produces_empty_log_and_null_lookup_responses(
    spark, other_models_dir
):
    assert predictions.prediction_run_log(spark, other_models_dir).isEmpty()
    assert stored_models.permutation_importance(spark, other_models_dir).isEmpty()
    response_rows = predictions.lookup_responses(spark, other_models_dir).collect()
    assert {row.response for row in response_rows} == {None} and any(
        row.n_results for row in response_rows
    )


def test_lookup_responses_report_missing_ids_verbatim(spark, odd_dir):
    empty_lookup, mixed_lookup, invalid_lookup = sorted(
        predictions.lookup_responses(spark, odd_dir).collect()
    )
    assert json.loads(empty_lookup.response) == {
        "count": 0,
        "missing_ids": [],
        "results": [],
    }
    assert (mixed_lookup.n_results, mixed_lookup.missing_ids) == (
        1,
        ["5", "x", str(10**40)],
    )
    assert (invalid_lookup.n_results, len(invalid_lookup.missing_ids)) == (0, 4)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (cleaning.null_profile, 80),
        (cleaning.imputation_values, 18),
        (features.target_correlation, 41),
        (features.information_gain, 41),
        (stored_models.permutation_importance, 41),
        (cleaning.prepare_listings, 0),
    ],
)
def test_reports_on_empty_tables_return_one_row_per_column(
    spark, tiny_tables_dir, tmp_path, query, n_rows
):
    empty_tables = {
        name: create_input_df(spark, name, [])
        for name in ("listings", "occupancy_labels")
    }
    assert (
        len(
            {
                row[0]
                for row in query(
                    spark, override_tables(tiny_tables_dir, tmp_path, **empty_tables)
                ).collect()
            }
        )
        == n_rows
    )
