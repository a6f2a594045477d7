"""Streaming feature scoring and lookup serving. The model is fixed for the duration of each call."""

from pyspark.sql import DataFrame

from staycast.models.store import ServedModel, derive_run_id
from staycast.operators.joins import lookup_join
from staycast.plans.scoring import PredictionTable
from staycast.runtime import materialize
from staycast.schemas import ID
from staycast.serving.lookups import (
    filter_requested_listings,
    parse_lookups,
    extract_requested_ids,
)
from staycast.serving.predictions import predict_encoded
from staycast.serving.requests import get_rejected_requests
from staycast.sources.workspace import Workspace
from staycast.streaming.arrivals import append_to_logs, process_available_batches

RESPONSE_SCHEMA = (
    f"request_id bigint, {ID} bigint, found boolean, prediction int, score double"
)


def score_feature_stream(
    features_df: DataFrame, model: ServedModel | None, workspace: Workspace
) -> DataFrame:
    """Append a prediction for each new row to its batch's time partition, and return all predictions so far.

    Without a model the stream is not consumed, so the rows remain available for a later call.
    """
    table_name = "streamed_predictions"
    prediction_table = PredictionTable(workspace, workspace.root / table_name)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_table.append(
            derive_run_id(table_name, batch_id), predict_encoded(batch_df, model)
        )

    if model:
        process_available_batches(features_df, workspace, table_name, score_batch)
    return prediction_table.read()


def serve_lookup_stream(
    requests_df: DataFrame,
    encoded_df: DataFrame,
    model: ServedModel | None,
    workspace: Workspace,
) -> DataFrame:
    """Append one response per new request and listing ID, report malformed requests, and return all responses so far.

    Each batch scores only the requested listings, once each. Without a model the stream is not consumed.
    """

    def route_batch(lookups_df: DataFrame) -> dict[str, DataFrame]:
        requested_ids_df = extract_requested_ids(lookups_df)
        predictions_df = materialize(
            predict_encoded(
                filter_requested_listings(encoded_df, requested_ids_df), model
            ).select(ID, "prediction", "score")
        )
        joined_df = lookup_join(requested_ids_df, predictions_df, [ID], "left")
        responses_df = joined_df.selectExpr(
            "request_id", ID, "score IS NOT NULL AS found", "prediction", "score"
        )
        return {
            "lookup_answers": responses_df,
            "reports/malformed_lookups": get_rejected_requests(lookups_df),
        }

    if model:
        append_to_logs(
            parse_lookups(requests_df), workspace, "lookup_answers", route_batch
        )
    return workspace.log("lookup_answers").read(schema=RESPONSE_SCHEMA)
