"""Streaming ingestion, cleaning and upserts of listings."""

from pyspark.sql import DataFrame

from staycast.functions.text import strip_markup
from staycast.listings import rules
from staycast.listings.cleaning import in_dollars
from staycast.listings.identity import OVERVIEW_COLUMNS
from staycast.operators.columns import aggregate, union_all
from staycast.operators.dedup import upsert
from staycast.runtime import create_local_df
from staycast.schemas import ID, LISTING_TYPES, TABLE_SCHEMAS, TARGET
from staycast.sources.downloads import (
    get_rejected_records,
    parse_downloads,
    get_valid_records,
)
from staycast.sources.workspace import Workspace
from staycast.streaming.arrivals import append_to_logs, process_available_batches

RAW_STORE_SCHEMA = f"{TABLE_SCHEMAS['listings']}, file_id bigint"
CLEANED_SCHEMA = f"{ID} bigint, scrape_id bigint, city string, description string, price double, log_price double, {TARGET} int"
LATEST_SCHEMA = f"{ID} bigint, scrape_id bigint, first_scrape_id bigint, " + ", ".join(
    f"{name} {LISTING_TYPES[name]}" for name in OVERVIEW_COLUMNS
)
BATCHES_PER_COMPACTION = 16


def ingest_files(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Append valid records from new downloads to the raw store, report rejected records, and return the store."""

    def route_batch(parsed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "raw_store": get_valid_records(parsed_df),
            "reports/ingest_problems": get_rejected_records(parsed_df),
        }

    append_to_logs(parse_downloads(files_df), workspace, "raw_store", route_batch)
    return workspace.log("raw_store").read(schema=RAW_STORE_SCHEMA)


def clean_listing_stream(
    raw_df: DataFrame, rates_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Deduplicate, clean and append usable rows, skipping rules that need statistics; return all cleaned rows."""
    deduplicated_df = raw_df.selectExpr(
        f"id AS {ID}",
        "scrape_id",
        f"{strip_markup('city')} AS city",
        f"{strip_markup(rules.parse_and_fill_column('description'))} AS description",
        f"{rules.parse_column('price')} AS price",
        f"{rules.HIGH_OCCUPANCY} AS {TARGET}",
        f"{rules.IS_USABLE} AS usable",
    ).dropDuplicates([ID, "scrape_id"])

    def route_batch(rows: DataFrame) -> dict[str, DataFrame]:
        cleaned_df = in_dollars(rows.filter("usable"), rates_df)
        return {
            "cleaned_listings": cleaned_df.select(
                ID, "scrape_id", "city", "description", "price", "log_price", TARGET
            ),
            "reports/dropped_rows": rows.selectExpr(
                "count_if(usable) AS n_kept", "count_if(NOT usable) AS n_dropped"
            ),
        }

    append_to_logs(deduplicated_df, workspace, "cleaned_listings", route_batch)
    return workspace.log("cleaned_listings").read(schema=CLEANED_SCHEMA)


class LatestListings:
    """A merge-on-read table of each listing's latest scrape, updated from a stream.

    To avoid a full table rewrite per micro-batch, each batch is aggregated by listing and appended to a log.
    Reads merge in the pending batches, which are compacted into the snapshot every `batches_per_rewrite`
    batches. Merges are idempotent, so the job can safely be interrupted between any two steps.
    """

    def __init__(
        self, workspace: Workspace, batches_per_rewrite: int = BATCHES_PER_COMPACTION
    ) -> None:
        self.workspace = workspace
        self.batches_per_rewrite = batches_per_rewrite
        self._merged = workspace.table("latest_listings/merged")
        self._batches = workspace.log("latest_listings/batches")
        self._progress = workspace.document("latest_listings/progress")

    def follow(self, raw_df: DataFrame) -> DataFrame:
        """Upsert all available raw listings and return the updated table."""
        process_available_batches(
            raw_df, self.workspace, "latest_listings", self._upsert
        )
        return self.read()

    def read(self) -> DataFrame:
        snapshot_df = (
            self._merged.read()
            if self._merged.exists()
            else create_local_df(self.workspace.spark, [], LATEST_SCHEMA)
        )
        pending_dfs = [
            self._batches.read(batch_id, LATEST_SCHEMA)
            for batch_id in self._pending_batches()
        ]
        return (
            upsert(snapshot_df, union_all(pending_dfs), [ID], _newest)
            if pending_dfs
            else snapshot_df
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.selectExpr(
            f"id AS {ID}",
            "scrape_id",
            "scrape_id AS first_scrape_id",
            *OVERVIEW_COLUMNS,
        )
        self._batches.append(batch_id, _newest(updates_df))
        if len(self._pending_batches()) >= self.batches_per_rewrite:
            self._merged.replace(self.read())
            self._progress.merge({"merged_through": batch_id})

    def _pending_batches(self) -> list[str]:
        last_merged_id = self._progress.read().get("merged_through", -1)
        return [
            batch_id
            for batch_id in self._batches.keys()
            if int(batch_id) > last_merged_id
        ]


def _newest(rows: DataFrame) -> DataFrame:
    latest_df = aggregate(
        rows,
        [ID],
        "max(scrape_id) AS last_scrape_id",
        "min(first_scrape_id) AS first_scrape_id",
        f"max_by(struct({', '.join(OVERVIEW_COLUMNS)}), scrape_id) AS newest",
    )
    return latest_df.selectExpr(
        ID, "last_scrape_id AS scrape_id", "first_scrape_id", "newest.*"
    )
