"""Serving job: handle prediction requests with a workspace's stored model and features, without refitting."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from staycast.config import Config
from staycast.models.store import ModelStore, ServedModel
from staycast.operators.columns import union_all
from staycast.operators.joins import lookup_join
from staycast.plans.features import read_categories
from staycast.runtime import run_concurrently, materialize
from staycast.schemas import ID, PASS_THROUGH_COLUMNS
from staycast.serving.lookups import (
    filter_requested_listings,
    parse_lookups,
    extract_requested_ids,
)
from staycast.serving.predictions import predict_unencoded
from staycast.serving.records import parse_record_requests, record_predictions
from staycast.serving.requests import get_rejected_requests
from staycast.serving.validation import (
    validate_listings,
    get_valid_listings,
    summarize_validation,
)
from staycast.sources.workspace import Workspace


def serve_requests(
    workspace: Workspace, requests: DataFrame, config: Config, run_key: str
) -> None:
    """Append the responses for each request type to the `answers/<kind>` log under `run_key`.

    Stored and submitted listings both use the model's training-time encoder, so a listing gets the same score either
    way. Unmatched IDs go to `reports/missing_ids` and rejected requests to `reports/invalid_requests`.
    """
    model = load_servable_model(ModelStore(workspace), config)
    property_types = read_categories(workspace, "property_type").selectExpr(
        "category AS property_type"
    )
    lookups, validated_df, records = run_concurrently(
        lambda: materialize(parse_lookups(requests)),
        lambda: materialize(validate_listings(requests, property_types)),
        lambda: materialize(parse_record_requests(requests, model.forest.input_names)),
    )
    requested_ids = extract_requested_ids(lookups)
    predictions = _predict_with_features(
        filter_requested_listings(workspace.table("features").read(), requested_ids),
        PASS_THROUGH_COLUMNS,
        model,
    )
    lookup_results = lookup_join(requested_ids, materialize(predictions), [ID], "left")
    invalid_df = (
        summarize_validation(validated_df)
        .filter("NOT is_valid")
        .selectExpr("request_id", "'invalid_fields' AS problem", "failed_fields")
    )
    outputs = {
        "answers/ids": lookup_results.filter("score IS NOT NULL"),
        "answers/listing": _predict_with_features(
            get_valid_listings(validated_df), ["request_id"], model
        ),
        "answers/records": record_predictions(records, model),
        "reports/missing_ids": lookup_results.filter("score IS NULL").select(
            "request_id", ID
        ),
        "reports/invalid_requests": union_all(
            [invalid_df, get_rejected_requests(lookups), get_rejected_requests(records)]
        ),
    }
    run_concurrently(
        *(
            partial(workspace.log(name).append, run_key, df)
            for name, df in outputs.items()
        )
    )


def load_servable_model(store: ModelStore, config: Config) -> ServedModel:
    """Load the configured model, raising `LookupError` if the model or its encoder is missing."""
    model = store.resolve(config.model_name, config.model_alias)
    if model is None:
        raise LookupError(
            f"{config.model_name} has no {config.model_alias} with stored trees; retrain first"
        )
    if model.encoder is None:
        raise LookupError(
            f"version {model.version} of {model.name} was saved without its encoder"
        )
    return model


def _predict_with_features(
    listings: DataFrame, keep_columns: Sequence[str], model: ServedModel
) -> DataFrame:
    """Score `listings` and include the encoded model inputs as a `features` column."""
    predictions = predict_unencoded(
        listings, [*keep_columns, f"{model.encoder.input_array} AS encoded"], model
    )
    return predictions.withColumnRenamed("encoded", "features")
