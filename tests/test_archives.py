"""Tests for city archives and the raw store. All files built here, including the corrupt ones, are synthetic."""

import gzip
import os
import random

import pytest

from staycast import cli
from staycast.plans.raw_store import RawStore
from staycast.sources import archives
from staycast.sources.archives import UnreadableArchiveError, read_city_files
from staycast.sources.outputs import LogTable
from tests.support import create_listing_files_df, stopping_at

HEADER = "id,scrape_id,price,host_name,picture_url,availability_60,name"


def write_archive(path, ids, extra_lines=""):
    lines = [
        HEADER,
        *(f'{n},1,${n + 1}.00,Host,picture,{n % 30},"two\nlines"' for n in ids),
    ]
    path.write_bytes(gzip.compress("\n".join([*lines, extra_lines]).encode()))
    return str(path)


def test_count_and_collect_both_exclude_overlong_records(spark, tmp_path):
    ragged_lines = "7\n8,1,$1,Host,picture,0,name,surplus\n9,1,$1,Host,picture,0,,\n"
    paths = {
        "São Paulo": write_archive(
            tmp_path / "são paulo 100%.csv.gz", range(3), ragged_lines
        ),
        "B": write_archive(tmp_path / "b.csv.gz", [4]),
    }
    df = read_city_files(spark, paths)
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 4, 7] and df.count() == 5
    assert dict(df.groupBy("city").count().collect()) == {"São Paulo": 4, "B": 1}


def test_many_city_files_with_same_header_use_single_scan(spark, tmp_path, capsys):
    df = read_city_files(
        spark,
        {
            f"City {n}": write_archive(tmp_path / f"{n}.csv.gz", [n])
            for n in range(2000)
        },
    )
    df.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert dict(df.select("id", "city").collect()) == {
        n: f"City {n}" for n in range(2000)
    }


def test_large_archive_is_repartitioned_based_on_file_size(
    spark, tmp_path, monkeypatch
):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    path = write_archive(tmp_path / "large.csv.gz", range(200 * n_tasks))
    monkeypatch.setattr(archives, "BYTES_PER_TASK", os.path.getsize(path) // n_tasks)
    pdf = (
        read_city_files(spark, {"Aville": path})
        .selectExpr("id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(pdf.id) == list(range(200 * n_tasks))
    assert pdf.task.value_counts().max() < 300


@pytest.mark.parametrize("damage", ["missing", "empty", "not gzip", "cut off"])
def test_unreadable_archive_raises_error_with_city_name(workspace, tmp_path, damage):
    path = tmp_path / "spoilt.csv.gz"
    valid_gzip = gzip.compress(
        f"{HEADER}\n{random.Random(0).randbytes(3_000_000).hex('\n', 100)}".encode(), 1
    )
    if damage != "missing":
        path.write_bytes(
            {
                "empty": gzip.compress(b""),
                "not gzip": b"plain text",
                "cut off": valid_gzip[:-999],
            }[damage]
        )
    paths = {
        "Sound": write_archive(tmp_path / "sound.csv.gz", [1]),
        "Spoiltville": str(path),
    }
    with pytest.raises(UnreadableArchiveError, match="Spoiltville"):
        RawStore(workspace).add("today", city_files=paths)
    assert RawStore(workspace).listings().isEmpty()


def test_incremental_run_writes_only_new_downloads(spark, workspace):
    store = RawStore(workspace)
    csv_by_file_id = {1: "id\n1\n2\n", 2: None, 3: "id\n3\n4,surplus\n"}
    with stopping_at(
        LogTable, "append", lambda log, *_: log.location.path.endswith("/deliveries")
    ):
        store.add(
            "monday", create_listing_files_df(spark, {1: csv_by_file_id[1], 2: None})
        )
    for day in ("tuesday", "wednesday"):
        store.add(day, create_listing_files_df(spark, csv_by_file_id))
    assert [
        workspace.log("raw").read(day).count()
        for day in ("monday", "tuesday", "wednesday")
    ] == [3, 2, 0]
    assert sorted(row.id for row in store.listings().collect()) == [1, 2, 3]
    assert sorted(row[2:] for row in store.deliveries().collect()) == [
        (1, 2, 0),
        (2, 0, 1),
        (3, 1, 1),
    ]
    rejected_df = (
        workspace.log("reports/download_problems").read().select("file_id", "problem")
    )
    assert dict(rejected_df.collect()) == {2: "empty_download", 3: "overlong_record"}


def test_daily_job_ingests_configured_files_and_reruns_without_duplicates(
    workspace, tiny_tables_dir, tmp_path
):
    paths = {
        "Aville": write_archive(tmp_path / "a.csv.gz", range(20)),
        "Btown": write_archive(tmp_path / "b.csv.gz", range(20, 30)),
    }
    config_path = tmp_path / "settings.toml"
    city_entries = "".join(f'{city} = "{path}"\n' for city, path in paths.items())
    config_path.write_text(
        f"read_stored = false\nread_downloads = false\n[city_files]\n{city_entries}"
    )
    command = [
        "features",
        "--tables",
        tiny_tables_dir,
        "--workspace",
        workspace.root.path,
        "--config",
        str(config_path),
    ]
    cli.main([*command, "--run-key", "first"])
    os.utime(write_archive(tmp_path / "b.csv.gz", range(20, 40)), (0, 2e9))
    cli.main([*command, "--run-key", "second"])

    deliveries_df = RawStore(workspace).deliveries().select("city", "n_records")
    assert sorted(deliveries_df.collect()) == [
        ("Aville", 20),
        ("Btown", 10),
        ("Btown", 20),
    ]
    assert workspace.table("prepared").read().count() == 40
    encoded_df = workspace.table("encoded").read()
    assert encoded_df.selectExpr(
        "count_if(split = 'test')", "sum(city_btown)"
    ).first() == (12, 20)
    assert workspace.log("lineage").read("second").first().source == ", ".join(
        paths.values()
    )
