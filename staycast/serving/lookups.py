"""Parse and score requests that look up listings by id."""

from pyspark.sql import DataFrame

from staycast.functions.json_values import raw_array_items, parse_document
from staycast.functions.parsing import parse_id
from staycast.models.store import ServedModel
from staycast.operators.columns import aggregate
from staycast.operators.joins import lookup_join
from staycast.runtime import materialize
from staycast.schemas import ID
from staycast.serving.predictions import predict_encoded
from staycast.serving.requests import deduplicate_requests

RESULT_COLUMNS = (ID, "prediction", "score", "lat", "lon", "model_version")


def parse_lookups(requests: DataFrame) -> DataFrame:
    """Parse each lookup into `entries`, kept as raw text to preserve id precision. Invalid bodies set `problem`."""
    entries_expr = raw_array_items("body", "ids")
    return (
        deduplicate_requests(requests, "ids")
        .selectExpr("*", f"{parse_document('body')} IS NOT NULL AS is_json")
        .selectExpr(
            "request_id",
            "is_json",
            f"CASE WHEN is_json THEN {entries_expr} END AS entries",
        )
        .selectExpr(
            "request_id",
            "entries",
            "CASE WHEN NOT is_json THEN 'malformed_json' WHEN entries IS NULL THEN 'no_id_list' END AS problem",
        )
    )


def extract_requested_ids(lookups: DataFrame) -> DataFrame:
    """Return one row per request and distinct id, dropping entries that are not valid ids."""
    ids_expr = f"array_distinct(array_compact(transform(entries, entry -> {parse_id('entry')})))"
    return lookups.selectExpr("request_id", f"explode({ids_expr}) AS {ID}")


def score_lookups(
    lookups: DataFrame, encoded: DataFrame, model: ServedModel | None
) -> DataFrame:
    """Return predictions and coordinates for each lookup's known listings, scoring each listing only once."""
    requested_ids = extract_requested_ids(materialize(lookups))
    predictions = materialize(
        predict_encoded(
            filter_requested_listings(encoded, requested_ids), model
        ).select(*RESULT_COLUMNS)
    )
    return lookup_join(requested_ids, predictions, [ID]).select(
        "request_id", *RESULT_COLUMNS
    )


def build_responses(
    lookups: DataFrame, encoded: DataFrame, model: ServedModel | None
) -> DataFrame:
    """Return `n_results`, the raw `missing_ids` and the JSON `response` (null without a model) per valid lookup.

    Entries are grouped by request, so the size of each group is bounded by its request body.
    """
    entries = (
        materialize(lookups)
        .filter("problem IS NULL")
        .selectExpr("request_id", "posexplode_outer(entries) AS (position, entry)")
        .selectExpr("*", f"{parse_id('entry')} AS {ID}")
    )
    matched_listings = filter_requested_listings(encoded, entries)
    if model:
        results = predict_encoded(matched_listings, model).selectExpr(
            ID, f"struct({', '.join(RESULT_COLUMNS)}) AS result"
        )
    else:
        results = matched_listings.selectExpr(ID, f"struct({ID}) AS result")
    joined = lookup_join(entries, materialize(results), [ID], "left")
    results_by_request = aggregate(
        joined.selectExpr("*", "entry IS NOT NULL AND result IS NULL AS is_missing"),
        ["request_id"],
        "sort_array(collect_set(result)) AS results",
        "sort_array(collect_list(struct(position, entry)) FILTER (WHERE is_missing)) AS missing",
    )
    payload_expr = (
        "struct(size(results) AS count, missing.entry AS missing_ids, results)"
    )
    response_expr = f"to_json({payload_expr}, map('ignoreNullFields', 'false'))"
    return results_by_request.selectExpr(
        "request_id",
        "CAST(size(results) AS BIGINT) AS n_results",
        "missing.entry AS missing_ids",
        f"CAST({response_expr if model else 'NULL'} AS STRING) AS response",
    )


def to_json_lines(responses: DataFrame) -> DataFrame:
    """Format each row from `build_responses` as a JSON object with `request_id` and `response`."""
    return responses.selectExpr(
        """format_string('{"request_id":%s,"response":%s}', request_id, response) AS line"""
    )


def filter_requested_listings(
    encoded: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Return the listings whose id appears in `requested_ids`."""
    return encoded.join(requested_ids.select(ID).distinct(), ID, "left_semi")
