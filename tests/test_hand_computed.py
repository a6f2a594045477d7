"""Test metrics, registry decisions and validation on synthetic rows with hand-computed expected results."""

import json

import pytest
from staycast.evaluation.curve import build_score_curve
from staycast.models.registry import apply_decisions, decide_promotions, register_runs
from staycast.runtime import materialize
from staycast.serving.validation import validate_listings
from tests.support import create_input_df
from tests.test_odd_rows import VALID_PAYLOAD

# (label, score) pairs by descending score. Four of the eight are positive, and one score is tied across classes.
LABEL_SCORE_PAIRS = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.7),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (1, 0.2),
    (0, 0.1),
]


@pytest.fixture(scope="module")
def scores(spark):
    return create_input_df(
        spark,
        "model_scores",
        [
            {"run_id": "r", "y_true": y, "y_score": score}
            for y, score in LABEL_SCORE_PAIRS
        ],
    )


@pytest.fixture(scope="module")
def curve(scores):
    return materialize(build_score_curve(scores, ["run_id"]))


def values(df, *columns):
    return [value for row in sorted(df.select(*columns).collect()) for value in row]


def test_registered_run_replaces_challenger_and_is_promoted_only_if_auc_is_higher(
    spark,
):
    version_rows = [
        {
            "model_name": name,
            "model_version": version,
            "run_id": "old",
            "model_alias": alias,
        }
        for name in ("ties", "wins")
        for version, alias in ((2, "champion"), (5, "challenger"))
    ]
    aucs = {"old": 0.7, "ties": 0.7, "wins": 0.701}
    run_rows = [
        {"run_id": name, "model_name": name, "test_auc": auc}
        for name, auc in aucs.items()
    ]
    runs_df = create_input_df(spark, "training_runs", run_rows)
    new_runs_df = runs_df.filter("run_id != 'old'").selectExpr(
        "model_name", "run_id", "array('price') AS input_names"
    )
    registered_df = materialize(
        register_runs(
            create_input_df(spark, "model_versions", version_rows), new_runs_df
        )
    )
    aliased_versions_df = apply_decisions(
        registered_df, decide_promotions(registered_df, runs_df)
    ).dropna(subset="model_alias")
    alias_assignments = values(
        aliased_versions_df, "model_name", "model_version", "model_alias"
    )
    assert alias_assignments == ["ties", 2, "champion", "wins", 6, "champion"]


def test_validation_reports_error_type_per_field(spark):
    overrides = {
        "accommodates": 2.5,
        "beds": "11",
        "bedrooms": "10",
        "city": "Lima",
        "latitude": None,
        "price": 0.22,
    }
    request = {
        "request_id": 1,
        "request_kind": "listing",
        "body": json.dumps(VALID_PAYLOAD | overrides),
    }
    requests_df = create_input_df(spark, "api_requests", [request])
    assert dict(
        validate_listings(
            requests_df, spark.sql("SELECT 'Entire flat' AS property_type")
        )
        .first()
        .errors
    ) == {
        "accommodates": "type",
        "beds": "less_equal",
        "city": "enum",
        "latitude": "missing",
        "price": "greater_equal",
    }
