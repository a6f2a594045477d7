"""Read and write feature sets: Parquet if the path ends in `.parquet`, otherwise CSV with a header."""

import logging
import re
from collections.abc import Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staycast.functions.parsing import parse_long
from staycast.functions.sql import quote
from staycast.operators.columns import aggregate, union_all, with_columns
from staycast.operators.joins import lookup_join
from staycast.operators.ordering import add_running_totals
from staycast.runtime import run_concurrently, create_local_df, materialize
from staycast.schemas import ID
from staycast.sources.downloads import CSV_OPTIONS

logger = logging.getLogger(__name__)

# Spark error conditions for sources that are missing, empty, corrupt or lack an id column. Other errors propagate.
_READ_ERROR_PATTERN = re.compile(
    "PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE|UNRESOLVED_COLUMN"
)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature set, casting ids to bigint without precision loss. Other CSV columns remain strings."""
    df = (
        spark.read.parquet(path)
        if _is_parquet(path)
        else spark.read.csv(path, **CSV_OPTIONS, enforceSchema=False)
    )
    if dict(df.dtypes).get(ID, "bigint") == "bigint":
        return df
    return with_columns(df, {ID: parse_long(f"CAST({ID} AS STRING)")})


def write_features(df: DataFrame, path: str) -> None:
    """Write a feature set to `path`, which must not already exist."""
    if _is_parquet(path):
        df.write.parquet(path)
    else:
        df.write.csv(path, **CSV_OPTIONS)


def read_features_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature set. If it has no id column, assign sequential ids from 0 by file name and row position.

    Offsets come from cumulative row counts per file split, so the rows themselves are neither sorted nor shuffled.
    """
    df = read_features(spark, path)
    if ID in df.columns:
        return df
    split_keys = ["_file", "_start"]
    with_metadata = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    )
    if _is_parquet(path):
        with_metadata = with_metadata.selectExpr("*", "_metadata.row_index AS _serial")
    else:
        with_metadata = materialize(
            with_metadata.selectExpr("*", "monotonically_increasing_id() AS _serial")
        )
    split_counts = aggregate(
        with_metadata, split_keys, "count(*) AS n", "min(_serial) AS first_serial"
    )
    offsets = add_running_totals(split_counts, [], split_keys, ["n"]).selectExpr(
        *split_keys, "n_before - first_serial AS _shift"
    )
    with_offsets = lookup_join(with_metadata, materialize(offsets), split_keys)
    return with_offsets.selectExpr(f"_serial + _shift AS {ID}", *map(quote, df.columns))


def read_available_ids(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read only the distinct ids from the feature sets, skipping sets that are missing or not fully readable."""

    def read_ids(path: str) -> DataFrame:
        try:
            return materialize(read_features(spark, path).select(ID))
        except (PySparkException, Py4JJavaError) as error:
            if not _READ_ERROR_PATTERN.search(str(error)):
                raise
            logger.warning("skipping %s: %s", path, str(error).splitlines()[0])
            return empty_df

    empty_df = create_local_df(spark, [], f"{ID} bigint")
    id_dfs = run_concurrently(
        *(partial(read_ids, path) for path in dict.fromkeys(paths))
    )
    return union_all([empty_df, *id_dfs]).dropna().distinct()


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".parquet")
