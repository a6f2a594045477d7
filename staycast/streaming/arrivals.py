"""Helpers for reading file streams and processing them with the available-now trigger."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.session import scoped_settings
from staycast.sources.workspace import Workspace

# These jobs accept arbitrarily late rows, so state keys never expire. RocksDB keeps them on disk, off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from `source_dir` with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def process_available_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each available micro-batch and its ID, then stop. Raises if a batch fails."""
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with scoped_settings(workspace.spark, _STATE_STORE_SETTINGS):
        query = writer.start(
            checkpointLocation=(workspace.root / "checkpoints" / name).path
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_to_logs(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    route_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> None:
    """Process all available micro-batches, appending each output of `route_batch` to the log named by its key.

    Each batch is computed once for all logs. Entries are keyed by batch ID, so replays are idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Fully evaluate a replayed batch even if its entries already exist, so the state store is updated.
            batch_df.persist().count()
            for log_name, output_df in route_batch(batch_df).items():
                workspace.log(log_name).append(batch_id, output_df)
        finally:
            batch_df.unpersist()

    process_available_batches(stream_df, workspace, name, append_batch)
