"""Tests for the side outputs that queries write to their workspace."""

import json

import pytest

from staycast.queries import cleaning, features, ingestion, metrics, predictions
from staycast.session import case_sensitive
from staycast.sources.workspace import Workspace
from tests.support import (
    assert_same_records,
    create_listing_files_df,
    collect_records,
    read_table_records,
    override_tables,
)


@pytest.fixture(autouse=True)
def known_scratch(workspace, monkeypatch):
    monkeypatch.setattr(Workspace, "scratch", lambda _: workspace)


def test_wide_verification_flags_match_long_format(spark, workspace, tiny_tables_dir):
    long_flags = {
        row[:3]: row.flag
        for row in cleaning.verification_flags(spark, tiny_tables_dir).collect()
    }
    with case_sensitive(spark):
        wide_rows = collect_records(workspace.table("verification_flags").read())
    flag_columns = list(wide_rows[0])[2:]
    assert flag_columns == sorted(flag_columns)
    assert {
        (row["listing_id"], row["scrape_id"], name): row[name]
        for row in wide_rows
        for name in flag_columns
    } == long_flags


def test_responses_are_written_as_json_lines(spark, workspace, tiny_tables_dir):
    rows = predictions.lookup_responses(spark, tiny_tables_dir).collect()
    responses = {row.request_id: json.loads(row.response) for row in rows}
    lines = [
        json.loads(row.line)
        for row in workspace.table("lookup_responses").read().collect()
    ]
    assert {
        line["request_id"]: line["response"] for line in lines
    } == responses and len(lines) == len(responses)


@pytest.mark.parametrize("query", [metrics.gains_table, metrics.performance_summary])
def test_metric_reports_are_rounded_to_three_decimals(
    spark, workspace, tiny_tables_dir, query
):
    unrounded_df = query(spark, tiny_tables_dir)
    report_df = workspace.table(f"reports/{query.__name__}").read()
    for row, unrounded_row in zip(
        *(
            collect_records(df.orderBy(unrounded_df.columns[:3]))
            for df in (report_df, unrounded_df)
        ),
        strict=True,
    ):
        assert row == pytest.approx(unrounded_row, abs=0.000501)
        assert all(
            value == round(value, 3)
            for value in row.values()
            if isinstance(value, float)
        )


def test_record_requests_are_either_scored_or_rejected(spark, workspace, tables_dir):
    scored_ids = {
        row.request_id
        for row in predictions.predict_records(spark, tables_dir).collect()
    }
    rejections = dict(workspace.table("reports/rejected_records").read().collect())
    requests = read_table_records(tables_dir, "api_requests")
    bodies = {
        row["request_id"]: row["body"]
        for row in requests
        if row["request_kind"] == "records"
    }
    assert rejections and scored_ids.isdisjoint(rejections)
    remaining_ids = bodies.keys() - scored_ids - rejections.keys()
    assert all(
        json.loads(bodies[request_id])["records"] == [] for request_id in remaining_ids
    )


def test_invalid_listings_are_reported_with_their_fields(
    spark, workspace, tiny_tables_dir
):
    predictions.predict_validated_records(spark, tiny_tables_dir)
    invalid_records = collect_records(
        predictions.validate_records(spark, tiny_tables_dir).filter("NOT is_valid")
    )
    assert invalid_records
    assert_same_records(
        collect_records(workspace.table("reports/invalid_listings").read()),
        invalid_records,
    )


def test_label_matches_are_counted(spark, workspace, tables_dir):
    features.feature_target_alignment(spark, tables_dir)
    encoded_ids = {
        row["listing_id"] for row in read_table_records(tables_dir, "encoded_rows")
    }
    labelled_ids = {
        row["listing_id"] for row in read_table_records(tables_dir, "occupancy_labels")
    }
    counts = workspace.table("reports/label_matches").read().collect()
    assert counts == [
        (len(encoded_ids), len(labelled_ids), len(encoded_ids & labelled_ids))
    ]


def test_numeric_coercion_infers_one_type_per_column_and_preserves_all_fields(
    spark, workspace, tiny_tables_dir, tmp_path
):
    # These files are synthetic test data.
    file_contents = {
        1: f"file_id,a,A,huge,far\n+{2**53 + 1},1,7,1,1\n,2.5,NA,{2**63},1e999\nx,x,x,x,x,x\n",
        2: "A,none\nseven\n",
    }
    input_dir = override_tables(
        tiny_tables_dir,
        tmp_path / "tables",
        listing_files=create_listing_files_df(spark, file_contents),
    )
    assert sorted(
        map(tuple, ingestion.coerce_numeric_columns(spark, input_dir).collect())
    ) == [
        (1, 0, "A", None, None, "7"),
        (1, 0, "a", None, 1.0, None),
        (1, 0, "far", None, None, "1"),
        (1, 0, "file_id", 2**53 + 1, None, None),
        (1, 0, "huge", None, None, "1"),
        (1, 1, "a", None, 2.5, None),
        (1, 1, "far", None, None, "1e999"),
        (1, 1, "huge", None, None, str(2**63)),
        (2, 0, "A", None, None, "seven"),
    ]
    with case_sensitive(spark):
        converted_df = workspace.table("converted_downloads").read()
        numeric_dtypes = {
            name: dtype for name, dtype in converted_df.dtypes if dtype != "string"
        }
        assert numeric_dtypes == {
            "_file_id": "bigint",
            "record_no": "int",
            "a": "double",
            "file_id": "bigint",
        }
        assert converted_df.count() == 3
