"""Queries for ingesting downloaded CSV files and upserting them into the stored listings."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import literal
from staycast.listings.identity import OVERVIEW_COLUMNS
from staycast.operators.columns import unique_name
from staycast.plans.deliveries import merge_deliveries, initialize_current_listings
from staycast.schemas import ID
from staycast.session import case_sensitive
from staycast.sources.downloads import (
    infer_column_types,
    convert_downloads,
    get_rejected_records,
    parse_downloads,
)
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace

_VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "decimal_value",
    "string": "text_value",
}


def ingest_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid downloaded records as typed raw listings, with their source file and record number."""
    return (
        parse_downloads(read_table(spark, tables_dir, "listing_files"))
        .filter("problem IS NULL")
        .drop("problem")
    )


def unreadable_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the empty files and overlong records rejected during ingestion."""
    return get_rejected_records(
        parse_downloads(read_table(spark, tables_dir, "listing_files"))
    )


def infer_column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer which columns of the downloaded files are fully numeric and which must remain strings."""
    return infer_column_types(read_table(spark, tables_dir, "listing_files"))


def coerce_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the downloads' fully numeric columns, write the result, and return non-null values unpivoted by type."""
    converted_df, column_names = convert_downloads(
        read_table(spark, tables_dir, "listing_files")
    )
    with case_sensitive(spark):
        renamed_df = converted_df.toDF(
            *(unique_name(key, column_names) for key in ("file_id", "record_no")),
            *column_names,
        )
        Workspace.scratch(spark).table("converted_downloads").replace(renamed_df)

    def build_struct_expr(name: str, field: str, field_type: str) -> str:
        values = (
            field if sql_type == field_type else "NULL" for sql_type in _VALUE_COLUMNS
        )
        return f"CAST(struct({literal(name)}, {', '.join(values)}) AS {struct_type})"

    struct_type = f"struct<column_name: string, {', '.join(f'{name}: {sql_type}' for sql_type, name in _VALUE_COLUMNS.items())}>"
    structs_sql = ", ".join(
        build_struct_expr(name, *field)
        for name, field in zip(column_names, converted_df.dtypes[2:], strict=True)
    )
    unpivoted_df = converted_df.selectExpr(
        "file_id",
        "record_no",
        f"inline(CAST(array({structs_sql}) AS array<{struct_type}>))",
    )
    return unpivoted_df.dropna("all", subset=list(_VALUE_COLUMNS.values()))


def upsert_listing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each listing's latest record, upsert the downloads, and return the table with each row's merge outcome."""
    workspace = Workspace.scratch(spark)
    initialize_current_listings(workspace, read_table(spark, tables_dir, "listings"))
    merged_df = merge_deliveries(
        workspace, read_table(spark, tables_dir, "listing_files")
    )
    return merged_df.selectExpr(
        f"id AS {ID}", "scrape_id", *OVERVIEW_COLUMNS, "file_id", "outcome"
    )
