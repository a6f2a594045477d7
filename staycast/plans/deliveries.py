"""Maintain the latest record for each listing by upserting incoming downloads."""

from pyspark.sql import DataFrame

from staycast.listings.identity import HAS_KEYS, newest_per_listing
from staycast.operators.columns import with_columns
from staycast.operators.dedup import upsert
from staycast.runtime import run_concurrently, materialize
from staycast.sources.downloads import (
    get_rejected_records,
    parse_downloads,
    get_valid_records,
)
from staycast.sources.workspace import Workspace

CURRENT_LISTINGS = "current_listings"


def initialize_current_listings(workspace: Workspace, raw_df: DataFrame) -> None:
    """Initialize the current listings table with the latest raw record for each listing."""
    listings_df = raw_df.selectExpr("*", "CAST(NULL AS BIGINT) AS file_id")
    workspace.table(CURRENT_LISTINGS).replace(newest_per_listing(listings_df))


def merge_deliveries(workspace: Workspace, files_df: DataFrame) -> DataFrame:
    """Upsert downloaded files into the current listings and return the table with each row's `outcome`.

    Conflict resolution depends only on the records, so files may arrive late, more than once, or in any batching.
    Rejected records are written to `reports/delivery_problems`.
    """
    table = workspace.table(CURRENT_LISTINGS)
    existing_df = table.read()
    rejection_reason_expr = (
        f"coalesce(problem, CASE WHEN NOT ({HAS_KEYS}) THEN 'missing_key' END)"
    )
    parsed_df = materialize(
        with_columns(parse_downloads(files_df), {"problem": rejection_reason_expr})
    )
    run_concurrently(
        lambda: table.replace(
            upsert(
                existing_df, get_valid_records(parsed_df), ["id"], newest_per_listing
            )
        ),
        lambda: workspace.table("reports/delivery_problems").replace(
            get_rejected_records(parsed_df)
        ),
    )
    previous_file_ids_df = existing_df.selectExpr("id", "struct(file_id) AS earlier")
    outcome_expr = """CASE WHEN earlier IS NULL THEN 'inserted' WHEN file_id <=> earlier.file_id THEN 'unchanged'
                      ELSE 'updated' END AS outcome"""
    return (
        table.read()
        .join(previous_file_ids_df, "id", "left")
        .selectExpr("* EXCEPT (earlier)", outcome_expr)
    )
