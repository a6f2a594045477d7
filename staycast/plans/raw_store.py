"""Idempotent ingestion of downloads into a workspace. Each file is parsed and written once, even if redelivered."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycast.operators.columns import aggregate, union_all
from staycast.operators.joins import lookup_join
from staycast.runtime import create_local_df
from staycast.schemas import TABLE_SCHEMAS
from staycast.sources.archives import (
    ARCHIVE_SCHEMA,
    Archive,
    find_archives,
    naming_the_city,
    read_archives,
)
from staycast.sources.downloads import (
    get_rejected_records,
    parse_downloads,
    get_valid_records,
)
from staycast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_FILE_COLUMNS = ["city", "file_path", "file_id"]
_RECORD_SCHEMA = f"{TABLE_SCHEMAS['listings']}, file_path string, file_id bigint, record_no int, problem string"
_DELIVERY_SCHEMA = f"{ARCHIVE_SCHEMA}, n_records bigint, n_problems bigint"


class RawStore:
    """Stores ingested records in the `raw` log and one row per source file in the `reports/deliveries` log."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self._records = workspace.log("raw")
        self._deliveries = workspace.log("reports/deliveries")

    def add(
        self,
        run_key: str,
        files_df: DataFrame | None = None,
        city_files: Mapping[str, str] | None = None,
    ) -> None:
        """Append records from `files_df` (rows of `listing_files`) and the city archives, skipping ingested files."""
        spark = self.workspace.spark
        self._account()
        new_archives = self._unseen(find_archives(spark, city_files or {}))
        record_dfs = [
            create_local_df(spark, [], _RECORD_SCHEMA),
            read_archives(spark, new_archives),
        ]
        if files_df is not None:
            ingested_df = (
                self.deliveries()
                .filter("file_path IS NULL")
                .selectExpr("file_id", "true AS is_known")
            )
            record_dfs.append(
                parse_downloads(
                    lookup_join(files_df, ingested_df, ["file_id"], "left").filter(
                        "is_known IS NULL"
                    )
                )
            )
        with naming_the_city(new_archives):
            self._records.append(run_key, union_all(record_dfs))
        self._account()

    def listings(self) -> DataFrame:
        """Return the valid records from all runs, with the raw columns and `file_id`."""
        return get_valid_records(self._records.read(schema=_RECORD_SCHEMA))

    def deliveries(self) -> DataFrame:
        """Return one row per file with its city and its valid (`n_records`) and rejected (`n_problems`) counts."""
        return self._deliveries.read(schema=_DELIVERY_SCHEMA)

    def _account(self) -> None:
        """Write ingestion reports for raw log entries that lack one, including entries from interrupted runs."""
        for run_key in set(self._records.keys()) - set(self._deliveries.keys()):
            records_df = self._records.read(run_key, _RECORD_SCHEMA)
            self.workspace.log("reports/download_problems").append(
                run_key, get_rejected_records(records_df)
            )
            counts_df = aggregate(
                records_df,
                _FILE_COLUMNS,
                "count_if(problem IS NULL) AS n_records",
                "count(problem) AS n_problems",
            )
            self._deliveries.append(run_key, counts_df)
            logger.info(
                "the records read per city and file are in %s",
                self._deliveries.entry(run_key).path,
            )

    def _unseen(self, archives: Sequence[Archive]) -> list[Archive]:
        if not archives:
            return []
        archives_df = create_local_df(
            self.workspace.spark,
            (archive._asdict() for archive in archives),
            ARCHIVE_SCHEMA,
        )
        new_file_keys = set(
            archives_df.join(self.deliveries(), _FILE_COLUMNS, "left_anti").collect()
        )
        return [
            archive
            for archive in archives
            if (archive.city, archive.file_path, archive.file_id) in new_file_keys
        ]
