"""Parse listings from downloaded CSV files stored as text in a table.

Each download has its own header, so columns are matched by name: missing columns are null and unknown ones are ignored.
Records with too few fields are padded with nulls; records with too many are rejected as malformed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staycast.functions.parsing import parse_double, parse_long
from staycast.functions.sql import constant_array, literal, text_array
from staycast.functions.text import null_if_missing
from staycast.operators.columns import aggregate
from staycast.operators.profiling import coerce_numeric, infer_text_column_types
from staycast.runtime import materialize, ensure_min_partitions
from staycast.schemas import LISTING_TYPES

# Null markers that data tools commonly write to CSV files.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILE_COLUMNS = [name for name in LISTING_TYPES if name != "city"]
# A field is quoted only if it starts with a quote. Commas and line breaks inside quotes are not delimiters.
_FIELD_PATTERN = '(?:"[^"]*")*+[^,]*'
_RECORD_PATTERN = r'(?:[^"\r\n]+|(?<![^,\n])(?:"[^"]*")++|"|\r(?!\n))++'


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse each `csv_text` into one row per record with `file_id`, `record_no`, `problem` and the typed raw columns.

    `problem` is null for valid records and `overlong_record` for those with more fields than the header. A file
    with no records produces a single row flagged `empty_download`.
    """
    positions_expr = f"transform({text_array(_FILE_COLUMNS)}, name -> CAST(array_position(header, name) AS INT) - 1)"
    records = _explode_records(
        _with_header(files), "size(header) AS width", f"{positions_expr} AS positions"
    )
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(_FILE_COLUMNS)
    }
    return records.selectExpr(
        "file_id",
        "record_no",
        """CASE WHEN fields IS NULL THEN 'empty_download'
                WHEN size(fields) > width THEN 'overlong_record' END AS problem""",
        *cast_raw_columns(field_exprs),
        "city",
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the raw columns and `file_id` of valid rows from `parse_downloads`, for loading into the raw store."""
    return parsed.filter("problem IS NULL").selectExpr(*LISTING_TYPES, "file_id")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_downloads` for error reporting."""
    return parsed.filter("problem IS NOT NULL").selectExpr(
        "file_id", "city", "record_no", "problem"
    )


def summarize_deliveries(raw_listings: DataFrame) -> DataFrame:
    """Return ingestion statistics for each file loaded into the raw store."""
    return aggregate(
        raw_listings,
        ["file_id", "city"],
        "count(*) AS n_records",
        "count(DISTINCT id) AS n_listings",
        "count(price) AS n_priced",
        "max(scrape_id) AS scrape_id",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Report how many files contain each header column and whether all of its values are numeric."""
    files_with_header = _with_header(files)
    column_names = files_with_header.selectExpr(
        "explode(array_distinct(header)) AS column_name"
    )
    cells = (
        _explode_records(files_with_header, "header")
        .filter("size(fields) <= size(header)")
        .selectExpr("inline(arrays_zip(header, fields)) AS (column_name, value)")
    )
    column_types = aggregate(column_names, ["column_name"], "count(*) AS n_files").join(
        infer_text_column_types(cells), "column_name", "left"
    )
    return column_types.fillna({"n_values": 0, "n_not_numeric": 0, "kind": "empty"})


def convert_downloads(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Parse valid records without a declared schema, inferring each column's type with `coerce_numeric`.

    Returns a DataFrame of `file_id`, `record_no`, `field_0`, `field_1`, ..., and the corresponding header names.
    The header names are returned separately because they may collide or differ only in case.
    """
    files_with_header = _with_header(files)
    column_names = sorted(
        row.name
        for row in files_with_header.selectExpr("explode(header) AS name")
        .distinct()
        .collect()
    )
    positions_expr = f"transform({constant_array(column_names, 'string')}, name -> int(array_position(header, name)) - 1)"
    records = _explode_records(
        files_with_header, "size(header) AS width", f"{positions_expr} AS positions"
    )
    field_exprs = (
        f"get(fields, positions[{index}]) AS field_{index}"
        for index in range(len(column_names))
    )
    raw_records = materialize(
        records.filter("size(fields) <= width").selectExpr(
            "file_id", "record_no", *field_exprs
        )
    )
    return (
        coerce_numeric(raw_records, raw_records.columns[2:])
        if column_names
        else raw_records
    ), column_names


def split_csv_fields(line_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into unquoted fields."""
    raw_fields_expr = f"regexp_extract_all(concat({line_expr}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND field != '"'"""
    unquoted_expr = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"transform({raw_fields_expr}, field -> IF({is_quoted}, {unquoted_expr}, field))"


def cast_raw_columns(field_exprs: Mapping[str, str]) -> list[str]:
    """Build SQL casts from the string `field_exprs` for all raw columns except `city`. Missing columns are null."""
    parsers = {"bigint": parse_long, "double": parse_double, "string": str}
    null_expr = "CAST(NULL AS STRING)"
    return [
        f"{parsers[LISTING_TYPES[name]](field_exprs.get(name, null_expr))} AS {name}"
        for name in _FILE_COLUMNS
    ]


def _with_header(files: DataFrame) -> DataFrame:
    lines_expr = f"regexp_extract_all(csv_text, {literal(_RECORD_PATTERN)}, 0) AS lines"
    header_expr = f"{split_csv_fields('get(lines, 0)')} AS header"
    return (
        ensure_min_partitions(files)
        .selectExpr("file_id", "city", lines_expr)
        .selectExpr("*", header_expr)
    )


def _explode_records(files_with_header: DataFrame, *per_file_exprs: str) -> DataFrame:
    values_expr = f"transform({split_csv_fields('line')}, value -> {null_if_missing('value', NULL_VALUES)})"
    records_expr = f"transform(slice(lines, 2, size(lines)), line -> {values_expr})"
    files = files_with_header.selectExpr("file_id", "city", "lines", *per_file_exprs)
    return files.selectExpr(
        "*", f"posexplode_outer({records_expr}) AS (record_no, fields)"
    )
