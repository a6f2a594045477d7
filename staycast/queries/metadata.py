"""Queries for category dictionaries, schemas, lineage and dataset metadata."""

from pyspark.sql import DataFrame, SparkSession

from staycast.clock import new_run_key
from staycast.config import Config
from staycast.functions.text import null_if_missing, strip_markup
from staycast.listings import rules
from staycast.listings.cleaning import clean_listings, fit_cleaning, fit_layout
from staycast.listings.reports import (
    COLUMN_DESCRIPTION_SCHEMA,
    content_stat_columns,
    describe_columns,
    build_lineage_records,
    compute_raw_stats,
)
from staycast.operators import profiling
from staycast.plans.features import build_schema_metadata, store_categories
from staycast.runtime import run_concurrently, create_local_df
from staycast.session import case_sensitive
from staycast.sources.dataset_info import merge_writes
from staycast.sources.tables import read_table, table_path
from staycast.sources.workspace import Workspace


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sorted distinct values of each text column in the usable listings and store them with the metadata."""
    usable_df = read_table(spark, tables_dir, "listings").filter(rules.IS_USABLE)
    text_df = usable_df.selectExpr(
        *(f"{rules.parse_column(name)} AS {name}" for name in rules.TEXT_COLUMNS)
    )
    dictionary_df = profiling.build_category_dictionary(
        text_df, rules.TEXT_COLUMNS, clean=strip_markup
    )
    return store_categories(Workspace.scratch(spark), dictionary_df, rules.TEXT_COLUMNS)


def approx_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to size a dictionary or encoding before building it."""
    raw_df = read_table(spark, tables_dir, "listings")
    text_df = raw_df.selectExpr(
        *(f"{null_if_missing(name)} AS {name}" for name in rules.STRING_COLUMNS)
    )
    return profiling.approximate_distinct_counts(text_df, rules.STRING_COLUMNS)


def schema_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the name, position, kind and role of each column in the cleaned schema, and save the schema as JSON."""
    layout = fit_layout(read_table(spark, tables_dir, "listings"))
    Workspace.scratch(spark).document("metadata").merge(
        build_schema_metadata(layout, Config())
    )
    return create_local_df(spark, describe_columns(layout), COLUMN_DESCRIPTION_SCHEMA)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log and return the size, schema, target, scrape date and content digest of the raw and prepared listings."""
    raw_df = read_table(spark, tables_dir, "listings")
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    lineage_log = Workspace.scratch(spark).log("lineage")
    with case_sensitive(spark):
        prepared_df = clean_listings(raw_df, rates_df, fit_cleaning(raw_df))
        stats_df = prepared_df.select(content_stat_columns(prepared_df))
        raw_stats, prepared_stats = run_concurrently(
            lambda: compute_raw_stats(raw_df), stats_df.first
        )
    source_path = table_path(tables_dir, "listings")
    lineage_log.append(
        new_run_key(),
        build_lineage_records(
            raw_df, raw_stats, prepared_df, prepared_stats.asDict(), source_path
        ),
    )
    return lineage_log.read().drop("source")


def merge_dataset_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the logged writes into one JSON document per dataset and return the documents' key-value pairs."""
    return merge_writes(
        Workspace.scratch(spark), read_table(spark, tables_dir, "dataset_info")
    ).drop("written_at")
