"""Validate single-listing requests and extract their raw features."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from staycast.functions.json_values import (
    as_number,
    as_text,
    as_type,
    is_absent,
    parse_document,
)
from staycast.functions.sql import literal, literals, text_array
from staycast.operators.columns import aggregate
from staycast.operators.joins import lookup_join
from staycast.runtime import materialize
from staycast.schemas import CATEGORICAL_FEATURES, REVIEW_SCORES
from staycast.serving.requests import deduplicate_requests


class Range(NamedTuple):
    low: float
    high: float
    whole: bool = False


# Allowed input values. Bounds are inclusive; valid property types are those seen in training.
RANGES = {
    "latitude": Range(-34.68, -34.53),
    "longitude": Range(-58.53, -58.36),
    "accommodates": Range(1, 10, whole=True),
    "bedrooms": Range(0, 10),
    "beds": Range(0, 10),
    "price": Range(0.23, 90927.88),
    "minimum_nights": Range(1, 730, whole=True),
    "maximum_nights": Range(1, 99999, whole=True),
    "number_of_reviews": Range(0, 992, whole=True),
    **dict.fromkeys(REVIEW_SCORES, Range(0, 5)),
    "instant_bookable": Range(0, 1, whole=True),
    "host_is_superhost": Range(0, 1, whole=True),
    "host_listings_count": Range(1, 670),
    "host_total_listings_count": Range(1, 2542),
}
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
CITIES = ("Buenos Aires",)


def validate_listings(requests: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Return each listing request's `errors`, at most one (`field_name`, `error_type`) per field, sorted by field.

    `known_categories` provides the allowed `property_type` values. The output also includes the submitted values for
    `get_valid_listings`: the `numbers` map and one column per categorical feature.
    """
    members_expr = as_type(parse_document("body"), "map<string, variant>")
    parsed = (
        deduplicate_requests(requests, "listing")
        .selectExpr("request_id", f"{members_expr} AS members")
        .selectExpr(
            "request_id",
            f"map_keys(map_filter(members, (name, value) -> NOT {is_absent('value')})) AS given",
            f"transform_values(members, (name, value) -> {as_number('value')}) AS numbers",
            *(
                f"{as_text(f'members[{literal(name)}]')} AS {name}"
                for name in CATEGORICAL_FEATURES
            ),
        )
    )
    property_types = materialize(
        known_categories.selectExpr("property_type", "true AS is_known_type").distinct()
    )
    field_errors_expr = f"filter(concat({_range_checks_expr()}, {_category_checks_expr()}), verdict -> verdict.error_type IS NOT NULL)"
    json_error_expr = (
        "array(struct('body' AS field_name, 'json_invalid' AS error_type))"
    )
    return lookup_join(parsed, property_types, ["property_type"], "left").selectExpr(
        "request_id",
        "numbers",
        *CATEGORICAL_FEATURES,
        f"IF(given IS NULL, {json_error_expr}, sort_array({field_errors_expr})) AS errors",
    )


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Return the `is_valid` flag and sorted `failed_fields` for each request."""
    return validated.selectExpr(
        "request_id",
        "size(errors) = 0 AS is_valid",
        "errors.field_name AS failed_fields",
    )


def count_violations(validated: DataFrame) -> DataFrame:
    """Count requests by field and error type, and compute their share of all requests."""
    errors = validated.selectExpr(
        "posexplode_outer(errors) AS (position, error)"
    ).select("position", "error.*")
    counts = aggregate(
        errors,
        ["field_name", "error_type"],
        "count(*) AS n_requests",
        "count_if(nvl(position, 0) = 0) AS n_first",
    )
    shares = counts.selectExpr(
        "* EXCEPT (n_first)", "n_requests / sum(n_first) OVER () AS request_share"
    )
    return shares.filter("field_name IS NOT NULL")


def get_valid_listings(validated: DataFrame) -> DataFrame:
    """Return `request_id` and one column per feature for requests that passed validation."""
    numeric_exprs = (f"numbers['{name}'] AS {name}" for name in RANGES)
    return validated.filter("size(errors) = 0").selectExpr(
        "request_id", *CATEGORICAL_FEATURES, *numeric_exprs
    )


def _range_checks_expr() -> str:
    rules = ", ".join(
        f"struct('{name}' AS name, {literal(float(low))} AS low, {literal(float(high))} AS high, {integer_only} AS whole)"
        for name, (low, high, integer_only) in RANGES.items()
    )
    values_expr = f"transform({text_array(RANGES)}, name -> numbers[name])"
    error_type_expr = """
        CASE WHEN value IS NULL THEN IF(array_contains(given, rule.name), 'type', 'missing')
             WHEN rule.whole AND value != rint(value) THEN 'type'
             WHEN value < rule.low THEN 'greater_equal'
             WHEN value > rule.high THEN 'less_equal' END"""
    check_expr = f"struct(rule.name AS field_name, {error_type_expr} AS error_type)"
    return f"zip_with(array({rules}), {values_expr}, (rule, value) -> {check_expr})"


def _category_checks_expr() -> str:
    conditions = {
        "property_type": "is_known_type",
        "room_type": f"room_type IN ({literals(ROOM_TYPES)})",
        "city": f"city IN ({literals(CITIES)})",
    }
    check_exprs = (
        f"struct('{name}' AS field_name, "
        f"CASE WHEN {is_allowed} THEN NULL WHEN array_contains(given, '{name}') THEN 'enum' "
        "ELSE 'missing' END AS error_type)"
        for name, is_allowed in conditions.items()
    )
    return f"array({', '.join(check_exprs)})"
