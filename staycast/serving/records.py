"""Parse and score requests that supply model inputs as schemaless records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.json_values import (
    as_integer,
    as_number,
    as_type,
    is_absent,
    parse_document,
)
from staycast.functions.sql import text_array
from staycast.models.store import ServedModel
from staycast.schemas import ID
from staycast.serving.predictions import predict
from staycast.serving.requests import deduplicate_requests


def parse_record_requests(requests: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Parse each request's `records` into ids and `features`. A non-null `problem` rejects the entire request.

    Missing or null inputs default to 0; non-numeric inputs invalidate the request. If no record in a request has an
    id, its records get sequential ids starting at 0.
    """
    value_expr = f"IF({is_absent('record[name]')}, 0D, {as_number('record[name]')})"
    id_expr = as_integer(f"record['{ID}']")
    record_expr = f"""struct(IF(has_ids, {id_expr}, position) AS {ID},
                        transform({text_array(input_names)}, name -> {value_expr}) AS features)"""
    return (
        deduplicate_requests(requests, "records")
        .selectExpr("request_id", f"{parse_document('body')} AS document")
        .selectExpr(
            "*",
            f"{as_type('document', 'array<map<string, variant>>', '$.records')} AS sent",
        )
        .selectExpr(
            "*", f"exists(sent, record -> map_contains_key(record, '{ID}')) AS has_ids"
        )
        .selectExpr(
            "*", f"transform(sent, (record, position) -> {record_expr}) AS records"
        )
        .selectExpr(
            "request_id",
            "records",
            """CASE WHEN document IS NULL THEN 'malformed_json'
                    WHEN sent IS NULL OR exists(sent, record -> record IS NULL) THEN 'no_record_list'
                    WHEN exists(flatten(records.features), value -> value IS NULL) THEN 'input_not_numeric'
               END AS problem""",
        )
    )


def record_predictions(parsed: DataFrame, model: ServedModel | None) -> DataFrame:
    """Return a prediction for each record in the valid requests, indexed by `record_no`."""
    records = parsed.filter("problem IS NULL").selectExpr(
        "request_id", "posexplode(records) AS (record_no, record)"
    )
    return predict(records.select("request_id", "record_no", "record.*"), model)
