"""Deduplicate raw rows and select one record per listing.

In the raw store, rows with the same `id` and `scrape_id` are duplicates. Downloads have no such guarantee, so tables
that include them have two provenance columns: `file_id` (null for stored rows) and `content_hash`.
"""

from pyspark.sql import DataFrame

from staycast.operators.columns import aggregate, rename_if_present, union_all
from staycast.operators.dedup import deduplicate_by_key
from staycast.operators.profiling import row_hash
from staycast.schemas import ID, LISTING_TYPES

HAS_KEYS = "id IS NOT NULL AND scrape_id IS NOT NULL"
# Columns that help a reader identify a listing record.
OVERVIEW_COLUMNS = (
    "last_scraped",
    "host_id",
    "city",
    "name",
    "price",
    "availability_60",
)


def append_downloads(stored_df: DataFrame, downloaded_df: DataFrame) -> DataFrame:
    """Union the raw store with the downloaded records that have both keys, including the provenance columns."""
    combined_df = union_all([stored_df, downloaded_df.filter(HAS_KEYS)])
    return combined_df.selectExpr(
        "*", f"{row_hash(list(LISTING_TYPES))} AS content_hash"
    )


def get_provenance_columns(df: DataFrame) -> list[str]:
    """Return the provenance columns present in `df`."""
    return [name for name in ("file_id", "content_hash") if name in df.columns]


def get_dedup_key(raw: DataFrame) -> list[str]:
    """Return the key columns that identify duplicate raw rows."""
    return [name for name in ("id", "scrape_id", "content_hash") if name in raw.columns]


def select_distinct_rows(raw: DataFrame, *expressions: str) -> DataFrame:
    """Select the deduplication key and the given expressions, drop duplicates and rename `id` to the `ID` column."""
    return rename_if_present(
        raw.selectExpr(*get_dedup_key(raw), *expressions).distinct(), "id", ID
    )


def deduplicate_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows, keeping all columns of the first ingested row for each key."""
    return deduplicate_by_key(raw, get_dedup_key(raw), _ingestion_order(raw))


def get_earliest_per_listing(df: DataFrame, key: str = ID) -> DataFrame:
    """Return each listing's row from its earliest scrape. Ties prefer the stored row, then the earliest file."""
    return deduplicate_by_key(df, [key], _ingestion_order(df))


def newest_per_listing(raw: DataFrame) -> DataFrame:
    """Return each listing's row from its latest scrape. Ties prefer the latest file, then the stored row.

    A content hash breaks any remaining ties, so the result is deterministic regardless of merge order.
    """
    return deduplicate_by_key(
        raw,
        ["id"],
        ["scrape_id DESC", "file_id DESC NULLS LAST", row_hash(list(LISTING_TYPES))],
    )


def summarize_first_scrapes(raw: DataFrame) -> DataFrame:
    """Return the overview columns from each listing's first scrape and the number of other rows dropped."""
    earliest_expr = f"min_by(struct(scrape_id, {', '.join(OVERVIEW_COLUMNS)}), scrape_id) AS earliest"
    listings_df = aggregate(raw, ["id"], earliest_expr, "count(*) - 1 AS n_removed")
    return listings_df.selectExpr(f"id AS {ID}", "earliest.*", "n_removed")


def _ingestion_order(df: DataFrame) -> list[str]:
    return ["scrape_id", *get_provenance_columns(df)]
