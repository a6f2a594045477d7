"""Read listings from per-city CSV archives in storage, compressed or uncompressed."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from staycast.functions.sql import quote
from staycast.functions.text import null_if_missing
from staycast.operators.columns import union_all
from staycast.operators.joins import lookup_join
from staycast.runtime import run_concurrently, create_local_df, ensure_min_partitions
from staycast.schemas import LISTING_TYPES, TABLE_SCHEMAS
from staycast.sources.downloads import (
    CSV_OPTIONS,
    NULL_VALUES,
    split_csv_fields,
    cast_raw_columns,
)
from staycast.sources.locations import Location

ARCHIVE_SCHEMA = "city string, file_path string, file_id bigint"
# Target on-disk bytes per task when casting records. The data is about ten times larger once decompressed.
BYTES_PER_TASK = 8 * 2**20


class Archive(NamedTuple):
    """Metadata for one city file. `file_id` is the modification time in ms, so later downloads have higher ids."""

    city: str
    file_path: str
    file_id: int
    header: str
    uri: str
    n_bytes: int


class UnreadableArchiveError(OSError):
    def __init__(self, city: str, path: str) -> None:
        super().__init__(f"the file of {city} is missing or unreadable: {path}")


def read_city_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read raw listings tagged with their city. `paths` maps each city to a file, directory or glob."""
    return read_archives(spark, find_archives(spark, paths)).select(*LISTING_TYPES)


def find_archives(spark: SparkSession, paths: Mapping[str, str]) -> list[Archive]:
    """List each city's files and read their headers without triggering a Spark job."""

    def list_city_archives(city: str, path: str) -> list[Archive]:
        try:
            files = Location(spark, path).files()
            headers = [Location(spark, file.path).first_line() for file in files]
        except Py4JJavaError as error:
            raise UnreadableArchiveError(city, path) from error
        if not files or not all(headers):
            raise UnreadableArchiveError(city, path)
        return [
            Archive(city, file.path, file.modified_ms, header, file.uri, file.n_bytes)
            for file, header in zip(files, headers, strict=True)
        ]

    archives_by_city = run_concurrently(
        *(partial(list_city_archives, city, path) for city, path in paths.items())
    )
    return [archive for archives in archives_by_city for archive in archives]


def read_archives(spark: SparkSession, archives: Sequence[Archive]) -> DataFrame:
    """Read the raw columns, `file_path` and `file_id` of valid records, using one scan per distinct header."""
    if not archives:
        return create_local_df(
            spark, [], f"{TABLE_SCHEMAS['listings']}, file_path string, file_id bigint"
        )
    sizes_by_header = defaultdict(dict)
    for archive in archives:
        sizes_by_header[archive.header][archive.file_path] = archive.n_bytes
    records = union_all(_scan_files(spark, sizes) for sizes in sizes_by_header.values())
    archive_metadata = create_local_df(
        spark,
        (archive._asdict() for archive in archives),
        f"{ARCHIVE_SCHEMA}, uri string",
    )
    return lookup_join(records, archive_metadata, ["uri"], "left").select(
        *LISTING_TYPES, "file_path", "file_id"
    )


@contextmanager
def naming_the_city(archives: Sequence[Archive]) -> Iterator[None]:
    """Re-raise Spark errors about an archive (e.g. a truncated file) as `UnreadableArchiveError` with its city."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error).replace(":///", ":/")
        matching_archives = [archive for archive in archives if archive.uri in message]
        if not matching_archives:
            raise
        archive = max(matching_archives, key=lambda archive: len(archive.uri))
        raise UnreadableArchiveError(archive.city, archive.file_path) from error


def _scan_files(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read files that share a header. `sizes` maps each path to its size in bytes."""
    paths = sorted(sizes)
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_ragged",
    )
    schema = reader.csv(paths[0]).schema
    field_exprs = {
        name: null_if_missing(quote(name), NULL_VALUES) for name in schema.names
    }
    # A malformed record with a non-null last column must have too many fields. Referencing that column also prevents
    # a count from reading only the corrupt record column (`_ragged`), which Spark disallows.
    is_short = f"{quote(schema.names[-1])} IS NULL AND size({split_csv_fields('_ragged')}) <= {len(field_exprs)}"
    records = (
        reader.schema(schema.add("_ragged", "string"))
        .csv(paths)
        .filter(f"_ragged IS NULL OR {is_short}")
    )
    records_with_uri = _repartition_by_size(
        records.selectExpr("*", "_metadata.file_path AS _uri"), list(sizes.values())
    )
    return records_with_uri.selectExpr(*cast_raw_columns(field_exprs), "_uri AS uri")


def _repartition_by_size(records: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Repartition records from large files based on input size, since the files are not splittable on read."""
    if max(sizes) <= BYTES_PER_TASK:
        return ensure_min_partitions(records)
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(sum(sizes) / BYTES_PER_TASK / n_cores)
    # Files are always read in the same order, so partitioning by position is deterministic on retry without a sort.
    return records.withColumn("_position", monotonically_increasing_id()).repartition(
        n_partitions, "_position"
    )
