"""Listing reports: row count reconciliation, amenities, host verifications, schema and lineage."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staycast.functions.sql import text_array
from staycast.listings import rules
from staycast.listings.cleaning import ColumnLayout
from staycast.listings.identity import get_dedup_key, select_distinct_rows
from staycast.operators.columns import aggregate
from staycast.operators.ordering import add_row_numbers
from staycast.operators.profiling import content_digest
from staycast.runtime import create_local_df
from staycast.schemas import FEATURES, ID, TARGET

COLUMN_DESCRIPTION_SCHEMA = (
    "column_name string, column_no int, kind string, column_role string"
)
LINEAGE_SCHEMA = """dataset string, n_rows bigint, n_columns int, target_column string, scrape_date string,
                    schema_json string, digest string, source string"""


def reconcile_row_counts(raw_df: DataFrame) -> DataFrame:
    """Break down each city's raw row count into duplicate, dropped and retained rows, and count retained listings."""
    key_counts_df = aggregate(
        raw_df,
        ["city", *get_dedup_key(raw_df), f"{rules.IS_USABLE} AS usable"],
        "count(*) AS n",
    )
    return aggregate(
        key_counts_df,
        ["city"],
        "sum(n) AS n_raw",
        "sum(n - 1) AS n_repeated",
        "count_if(NOT usable) AS n_dropped",
        "count_if(usable) AS n_kept",
        "count(DISTINCT CASE WHEN usable THEN id END) AS n_listings",
    )


def extract_amenity_tokens(raw_df: DataFrame) -> DataFrame:
    """Extract each distinct row's amenities into a `tokens` array, preserving order and duplicates."""
    tokens_df = select_distinct_rows(raw_df, "amenities").selectExpr(
        ID, "scrape_id", f"{rules.AMENITY_TOKENS} AS tokens"
    )
    return tokens_df.selectExpr("*", "size(tokens) AS n_tokens")


def build_amenity_dictionary(raw_df: DataFrame) -> DataFrame:
    """Build the amenity vocabulary, indexed in code point order, with each token's listing count across all scrapes.

    Amenity text is deduplicated per listing first, so text repeated across scrapes is tokenized only once.
    """
    tokens_df = (
        raw_df.select("id", "amenities")
        .distinct()
        .selectExpr("id", f"explode({rules.AMENITY_TOKENS}) AS token")
    )
    counts_df = aggregate(tokens_df, ["token"], "count(DISTINCT id) AS n_listings")
    return add_row_numbers(counts_df, [], ["token"], "token_no").select(
        "token", "token_no", "n_listings"
    )


def extract_verification_flags(raw_df: DataFrame) -> DataFrame:
    """Extract each distinct row's host verification flag names into a `flags` array."""
    return select_distinct_rows(raw_df, "host_verifications").selectExpr(
        ID, "scrape_id", f"{rules.VERIFICATION_FLAGS} AS flags"
    )


def unpivot_flags(flags_df: DataFrame, flag_names: Sequence[str]) -> DataFrame:
    """Unpivot the output of `extract_verification_flags` to one row per record and flag name, with a 0/1 indicator."""
    exploded_df = flags_df.selectExpr(
        "*", f"explode({text_array(flag_names)}) AS flag_name"
    )
    return exploded_df.selectExpr(
        ID,
        "scrape_id",
        "flag_name",
        "CAST(array_contains(flags, flag_name) AS INT) AS flag",
    )


def describe_columns(
    layout: ColumnLayout, features: Sequence[str] = FEATURES, target: str = TARGET
) -> list[dict]:
    """Return the name, position, kind and role of each column in the prepared table."""
    roles = dict.fromkeys(features, "feature") | {ID: "id", target: "target"}
    text_columns = set(rules.TEXT_COLUMNS) - set(rules.FLAG_COLUMNS)
    return [
        {
            "column_name": name,
            "column_no": position,
            "kind": "text" if name in text_columns else "numeric",
            "column_role": roles.get(name, "other"),
        }
        for position, name in enumerate(layout.columns)
    ]


def content_stat_columns(df: DataFrame) -> list[Column]:
    """Return the `n_rows` and `digest` aggregates, for use in `select` or in `observe` during a write."""
    return [expr("count(*) AS n_rows"), expr(f"{content_digest(df.columns)} AS digest")]


def compute_raw_stats(raw_df: DataFrame) -> dict[str, Any]:
    """Compute the raw listings' `content_stat_columns` and the earliest row's `scrape_date` in a single pass."""
    scrape_date_col = expr("min_by(last_scraped, struct(scrape_id, id)) AS scrape_date")
    return (
        raw_df.select(*content_stat_columns(raw_df), scrape_date_col).first().asDict()
    )


def build_lineage_records(
    raw_df: DataFrame,
    raw_stats: Mapping[str, Any],
    prepared_df: DataFrame,
    prepared_stats: Mapping[str, Any],
    source: str,
    target: str = TARGET,
) -> DataFrame:
    """Build lineage records for the raw and prepared tables: size, schema, target, scrape date, digest and source."""

    def build_record(
        dataset: str, df: DataFrame, stats: Mapping[str, Any]
    ) -> dict[str, Any]:
        schema_info = {"n_columns": len(df.columns), "schema_json": df.schema.json()}
        return {
            "dataset": dataset,
            "source": source,
            "scrape_date": raw_stats["scrape_date"],
            **schema_info,
            **stats,
        }

    records = [
        build_record("raw", raw_df, raw_stats),
        build_record("prepared", prepared_df, prepared_stats)
        | {"target_column": target},
    ]
    return create_local_df(raw_df.sparkSession, records, LINEAGE_SCHEMA)
