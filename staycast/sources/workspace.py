"""The root directory for all job outputs."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from staycast.clock import utc_now
from staycast.runtime import new_scratch_path
from staycast.sources.locations import Location, escape_path_segment
from staycast.sources.outputs import JsonDocument, LogTable, SnapshotTable

logger = logging.getLogger(__name__)


class Workspace:
    """Named tables, logs and documents under one root, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty scratch workspace in the cluster's shared directory."""
        workspace = cls(spark, new_scratch_path(spark, "workspace"))
        logger.info("scratch workspace: %s", workspace.root.path)
        return workspace

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.root / name)

    def log(self, name: str) -> LogTable:
        return LogTable(self.root / name)

    def document(self, name: str) -> JsonDocument:
        return JsonDocument(self.root / name)

    def progress(self, run_key: str, name: str) -> Location:
        """Return the location of a small file that persists a run's state across retries."""
        return self.root / "progress" / escape_path_segment(run_key) / name

    def run_once(self, run_key: str, stage: str, action: Callable[[], object]) -> None:
        """Run a stage unless a previous attempt with the same run key completed it."""
        marker = self.progress(run_key, stage)
        if marker.exists():
            logger.info("run %s has already finished %s", run_key, stage)
            return
        action()
        marker.write_text(utc_now().isoformat())
