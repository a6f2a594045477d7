"""Spark runtime utilities: shared scratch space, checkpointing, bounded collects and concurrent actions."""

import atexit
import operator
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

_checkpoint_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A cluster without that setting is refused. Only a session in local mode, whose one process is its executor, gets
    a temporary folder instead, which is removed when the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _get_local_temp_dir(sc.master)
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so later reads see the same rows even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame only if it has fewer partitions than cores, so expensive work uses every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as column names. Raise ValueError rather than truncate above `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, such as log entries. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    *actions: Callable[[], Any], max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order. Exceptions propagate."""
    spark = SparkSession.active()
    # Spark tracks the running query in thread-local properties, so each action needs its own copy of the caller's.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, wrapped_actions))


def _get_local_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="staycast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
