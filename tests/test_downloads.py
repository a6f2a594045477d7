"""Tests for CSV ingestion against Python's CSV reader. All files built here, including malformed ones, are synthetic."""

import gzip
import re
from collections import Counter, defaultdict

import pytest

from staycast.listings.identity import OVERVIEW_COLUMNS
from staycast.plans.deliveries import merge_deliveries, initialize_current_listings
from staycast.queries import ingestion
from staycast.schemas import LISTING_TYPES
from staycast.sources.archives import read_city_files
from staycast.sources.downloads import infer_column_types, parse_downloads
from tests.plain_csv import read_downloaded_records, parse_reference_csv
from tests.support import (
    assert_same_records,
    create_listing_files_df,
    make_listing,
    collect_records,
    create_input_df,
    read_table_records,
)

EDGE_CASE_CSV = (
    'name,unknown,id,beds\n"two\nlines, ""quoted"" \\",x,9007199254740993,1.5\n'
    '43" screen,,2,four\n\nNULL\n padded ,x,4,NA\ntoo,many,5,1,\n'
)
EDGE_CASE_RECORDS = [
    ('two\nlines, "quoted" \\', 2**53 + 1, 1.5, None),
    ('43" screen', 2, None, None),
    (None, None, None, None),
    (" padded ", 4, None, None),
]


@pytest.fixture(scope="module")
def delivered(tables_dir):
    return read_downloaded_records(tables_dir)


def test_ingested_downloads_match_reference_parser(spark, tables_dir, delivered):
    assert_same_records(
        collect_records(ingestion.ingest_listing_files(spark, tables_dir)), delivered
    )


def test_files_without_records_are_reported(spark, tables_dir, delivered):
    rejected_rows = ingestion.unreadable_downloads(spark, tables_dir).collect()
    empty_file_ids = {row.file_id for row in rejected_rows if row.record_no is None}
    assert empty_file_ids == {
        file["file_id"] for file in read_table_records(tables_dir, "listing_files")
    } - {record["file_id"] for record in delivered}


def test_handles_edge_case_records_and_empty_files(spark):
    parsed_df = parse_downloads(
        create_listing_files_df(
            spark, {1: EDGE_CASE_CSV, 2: None, 3: "", 4: "id,name\n"}
        )
    )
    valid_df = (
        parsed_df.filter("problem IS NULL")
        .orderBy("record_no")
        .select("name", "id", "beds", "price")
    )
    assert list(map(tuple, valid_df.collect())) == EDGE_CASE_RECORDS
    rejected_df = parsed_df.filter("problem IS NOT NULL").select("file_id", "problem")
    assert dict(rejected_df.collect()) == {1: "overlong_record"} | dict.fromkeys(
        (2, 3, 4), "empty_download"
    )


def test_handles_crlf_line_endings_and_very_long_fields(spark):
    long_text = 'say "hi",\r\n' * 20_000
    csv_text = 'id,name\r\n1,"' + long_text.replace('"', '""') + '"\r\n2,last'
    parsed_df = parse_downloads(create_listing_files_df(spark, {1: csv_text}))
    assert dict(parsed_df.select("id", "name").collect()) == {1: long_text, 2: "last"}


def test_city_files_use_same_parsing_rules_as_downloads(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(EDGE_CASE_CSV.encode()))
    (tmp_path / "b.csv").write_text('price,id\n"$1,000.00",7\n')
    df = read_city_files(
        spark, {"Aville": str(tmp_path / "a.csv.gz"), "B'town": str(tmp_path / "b.csv")}
    )
    assert dict(df.dtypes) == LISTING_TYPES
    expected = [(*record, "Aville") for record in EDGE_CASE_RECORDS] + [
        (None, 7, None, "$1,000.00", "B'town")
    ]
    assert Counter(
        map(tuple, df.select("name", "id", "beds", "price", "city").collect())
    ) == Counter(expected)


def test_type_inference_counts_every_field(spark, tables_dir):
    n_files, values = Counter(), defaultdict(list)
    for file in read_table_records(tables_dir, "listing_files"):
        header, valid_records = parse_reference_csv(file["csv_text"])
        n_files.update(header)
        for name, value in (
            cell for _, record in valid_records for cell in record.items()
        ):
            values[name].append(value)
    number_pattern = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
    expected = [
        (
            name,
            n,
            len(values[name]),
            sum(not number_pattern.fullmatch(value) for value in values[name]),
        )
        for name, n in n_files.items()
    ]
    assert sorted(
        row[:4] for row in ingestion.infer_column_kinds(spark, tables_dir).collect()
    ) == sorted(expected)


def test_single_value_widens_inferred_column_type(spark):
    files_df = create_listing_files_df(
        spark, {1: "a,b,c,A\n-1,1,1,\n+2,1e3, 2,NA\nx,x,x,x,x\n", 2: "alone\n"}
    )
    inferred_types = dict(
        infer_column_types(files_df).select("column_name", "kind").collect()
    )
    assert inferred_types == {
        "a": "integer",
        "b": "decimal",
        "c": "text",
        "A": "empty",
        "alone": "empty",
    }


def test_upsert_keeps_latest_scrape_per_listing(spark, tables_dir, delivered):
    stored_rows = [
        row | {"file_id": None} for row in read_table_records(tables_dir, "listings")
    ]
    keyed_rows = [
        row
        for row in stored_rows + delivered
        if row["id"] is not None and row["scrape_id"] is not None
    ]
    keyed_rows.sort(
        key=lambda row: (
            row["scrape_id"],
            row["file_id"] is not None,
            row["file_id"] or 0,
        )
    )
    stored_ids = {row["id"] for row in stored_rows}
    expected = [
        {name: row[name] for name in ("scrape_id", *OVERVIEW_COLUMNS, "file_id")}
        | {"listing_id": key}
        | {
            "outcome": (
                "inserted"
                if key not in stored_ids
                else "unchanged" if row["file_id"] is None else "updated"
            )
        }
        for key, row in {row["id"]: row for row in keyed_rows}.items()
    ]
    assert_same_records(
        collect_records(ingestion.upsert_listing_deliveries(spark, tables_dir)),
        expected,
    )


def test_merge_handles_late_arriving_and_duplicate_files(spark, workspace):
    initialize_current_listings(
        workspace,
        create_input_df(
            spark, "listings", [make_listing(n, 5, name="stored") for n in (1, 2, 3)]
        ),
    )
    newer_files = {8: "id,scrape_id,name\n1,4,stale\n2,5,later\n4,1,new\n,9,no id\n"}
    older_files = {7: "id,scrape_id,name\n2,5,earlier\n3,6,\n"}
    merge_deliveries(workspace, create_listing_files_df(spark, newer_files))
    merged_df = merge_deliveries(
        workspace, create_listing_files_df(spark, older_files | newer_files)
    )
    assert sorted(
        map(tuple, merged_df.select("id", "name", "file_id", "outcome").collect())
    ) == [
        (1, "stored", None, "unchanged"),
        (2, "later", 8, "unchanged"),
        (3, None, 7, "updated"),
        (4, "new", 8, "unchanged"),
    ]
    assert [
        row.problem
        for row in workspace.table("reports/delivery_problems").read().collect()
    ] == ["missing_key"]
