"""Tests for stored outputs, feature files and metadata documents."""

import json
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from staycast.queries.metadata import merge_dataset_info
from staycast.session import scoped_settings
from staycast.sources.dataset_info import merge_writes
from staycast.sources.feature_files import (
    read_available_ids,
    read_features_with_ids,
    write_features,
)
from tests.support import create_input_df, read_table_records


def create_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "IF(id = 7, raise_error('broken row'), id) AS id"
    )


def test_failed_replace_preserves_existing_table(spark, workspace):
    table = workspace.table("numbers")
    assert not table.exists()
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(create_failing_df(spark))
    assert table.read().count() == 3
    table.replace(spark.range(0).selectExpr("id AS part", "id"), partition_by=["part"])
    assert (table.read().columns, table.read().count()) == (["part", "id"], 0)


def test_log_append_is_atomic_and_idempotent(spark, workspace):
    log = workspace.log("numbers")
    with pytest.raises(SparkRuntimeException):
        log.append("a", create_failing_df(spark))
    assert not list(Path(log.location.path).iterdir())
    assert log.read(schema="id bigint").isEmpty()
    for key, n_rows in (("a", 2), ("a", 50), ("../b:*", 3)):
        log.append(key, spark.range(n_rows))
    assert (log.keys(), log.read().count(), log.read("../b:*").count()) == (
        ["../b:*", "a"],
        5,
        3,
    )


def test_document_merge_is_shallow(workspace):
    workspace.document("notes").merge({"a": {"x": 1}, "b": "é"})
    workspace.document("notes").merge({"a": {"y": 2}})
    assert workspace.document("notes").read() == {"a": {"y": 2}, "b": "é"}


def test_read_available_ids_combines_all_readable_sources(spark, tmp_path):
    paths = [
        str(tmp_path / name)
        for name in (
            "train.csv",
            "test.PARQUET",
            "other.csv",
            "torn.parquet",
            "absent.csv",
        )
    ]
    write_features(
        spark.range(2**53, 2**53 + 3).selectExpr(
            "'a,\"b\"' AS note", "id AS listing_id"
        ),
        paths[0],
    )
    write_features(spark.range(3).selectExpr("nullif(id, 1) AS listing_id"), paths[1])
    write_features(spark.range(9), paths[2])
    Path(paths[3]).write_text("made up for the test: not Parquet")
    ids = sorted(
        row.listing_id for row in read_available_ids(spark, paths * 2).collect()
    )
    assert ids == [0, 2, 2**53, 2**53 + 1, 2**53 + 2]
    assert read_available_ids(spark, paths[2:]).isEmpty()


@pytest.mark.parametrize("name", ["set.csv", "set.parquet"])
def test_generated_ids_follow_file_order_regardless_of_input_splits(
    spark, tmp_path, name
):
    path = str(tmp_path / name)
    with scoped_settings(
        spark,
        {"parquet.block.size": "2000", "spark.sql.files.maxPartitionBytes": "3000"},
    ):
        write_features(
            spark.range(5000, numPartitions=3).selectExpr(
                "id AS place", "0.5 AS price"
            ),
            path,
        )
        rows = read_features_with_ids(spark, path).collect()
    assert sorted((row.listing_id, int(row.place)) for row in rows) == [
        (i, i) for i in range(5000)
    ]


def test_existing_ids_are_preserved(spark, tmp_path):
    write_features(spark.range(70, 72).toDF("listing_id"), str(tmp_path / "set.csv"))
    assert sorted(
        read_features_with_ids(spark, str(tmp_path / "set.csv")).collect()
    ) == [(70,), (71,)]


def test_merge_dataset_info_matches_sequential_updates(spark, tables_dir):
    expected = {}
    for update in sorted(
        read_table_records(tables_dir, "dataset_info"),
        key=itemgetter("written_at", "update_id"),
    ):
        try:
            fields = json.loads(update["info_json"]).items()
        except (AttributeError, TypeError, ValueError):
            continue
        for name, value in fields:
            value_json = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
            expected[update["dataset_name"], name] = (value_json, update["update_id"])
    assert {
        row[:2]: row[2:] for row in merge_dataset_info(spark, tables_dir).collect()
    } == expected


def test_merge_preserves_keys_and_number_literals_and_ignores_stale_values(
    spark, workspace
):
    def create_updates_df(day, *payloads):
        rows = [
            {
                "update_id": 10 * day + i,
                "dataset_name": "d",
                "written_at": datetime(2025, 1, day),
                "info_json": payload,
            }
            for i, payload in enumerate(payloads)
        ]
        return create_input_df(spark, "dataset_info", rows)

    # The malformed updates are synthetic test data.
    newer_payload = (
        '{"a.b": {"z": 1.50, "y": [1E5, -0]}, "A": "\\u00e9 \\"", "[n]": null}'
    )
    merge_writes(
        workspace,
        create_updates_df(2, newer_payload, '{"A": 1', '{"A": NaN}', "[1]", None),
    )
    merge_writes(workspace, create_updates_df(1, '{"A": "old", "a": true}'))
    document = workspace.table("dataset_documents").read().first().document
    assert document == '{"A":"é \\"","[n]":null,"a":true,"a.b":{"z":1.50,"y":[1E5,-0]}}'


def test_source_with_corrupt_later_part_file_is_skipped_entirely(spark, tmp_path):
    valid_path = str(tmp_path / "sound.parquet")
    corrupt_path = str(tmp_path / "damaged.parquet")
    write_features(spark.range(2).toDF("listing_id"), valid_path)
    write_features(spark.range(5, 9, numPartitions=2).toDF("listing_id"), corrupt_path)
    Path(corrupt_path, "part-99999.parquet").write_text(
        "made up for the test: not Parquet"
    )
    assert sorted(read_available_ids(spark, [valid_path, corrupt_path]).collect()) == [
        (0,),
        (1,),
    ]
