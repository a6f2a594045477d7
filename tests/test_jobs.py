"""End-to-end tests of job outputs and of resuming interrupted jobs without repeating work."""

import json
import math
import re
from collections import defaultdict
from dataclasses import replace
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from staycast import cli
from staycast.config import Config
from staycast.models.store import ModelStore
from staycast.operators.profiling import content_digest
from staycast.plans import features as feature_job
from staycast.plans.nightly import run_nightly_pipeline
from staycast.plans.scoring import score_features
from staycast.queries import (
    cleaning_sql,
    features,
    features_sql,
    metadata,
    metadata_sql,
    predictions,
)
from staycast.schemas import LISTING_TYPES, PASS_THROUGH_COLUMNS
from staycast.session import case_sensitive
from staycast.sources.feature_files import write_features
from staycast.sources.locations import Location
from staycast.sources.outputs import LogTable
from staycast.sources.tables import read_table, table_path
from tests.plain_csv import read_downloaded_records
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    pairwise_auc,
    collect_records,
    run_sql,
    stopping_at,
    create_input_df,
    read_table_records,
    override_tables,
)


def get_first_prepared_rows(tables_dir):
    sql = f"FROM ({cleaning_sql.PREPARED_LISTINGS}) QUALIFY scrape_id = min(scrape_id) OVER (PARTITION BY listing_id)"
    return run_sql(sql, tables_dir).to_pandas().set_index("listing_id").sort_index()


def assert_stratified(listings_pdf):
    test_mask = listings_pdf.split == "test"
    assert test_mask.sum() == math.ceil(3 * len(listings_pdf) / 10)
    assert (
        abs(
            listings_pdf.high_occupancy[test_mask].sum()
            - test_mask.sum() * listings_pdf.high_occupancy.mean()
        )
        <= 0.5
    )


def test_prepare_writes_full_table_with_metadata_and_lineage(
    spark, workspace, tables_dir
):
    raw_df = read_table(spark, tables_dir, "listings")
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    feature_job.prepare(workspace, raw_df, rates_df, "the source", Config(), "today")
    with case_sensitive(spark):
        prepared = workspace.table("prepared").read().toArrow()

    columns = run_sql(
        f"{metadata_sql.PREPARED_COLUMNS} ORDER BY column_no", tables_dir
    )["column_name"].to_pylist()
    assert prepared.column_names == columns and {"verif_email", "verif_Email"} < set(
        columns
    )
    for sql in (
        cleaning_sql.IMPUTED_NUMERIC_VALUES,
        cleaning_sql.ROW_DEFAULTS,
        cleaning_sql.NORMALIZED_TEXTS,
    ):
        valid_rows_sql = f"FROM ({sql}) SEMI JOIN ({cleaning_sql.PREPARED_LISTINGS}) USING (listing_id, scrape_id)"
        expected_table = run_sql(valid_rows_sql, tables_dir)
        assert_same_records(
            prepared.select(expected_table.column_names).to_pylist(),
            expected_table.to_pylist(),
        )

    metadata_doc = workspace.document("metadata").read()
    assert (
        metadata_doc["columns"] == columns[:-1]
        and "license" in metadata_doc["dropped_columns"]
    )
    assert metadata_doc["n_dropped_rows"] == raw_df.distinct().count() - len(prepared)
    category_dirs = metadata_doc["categories_values_per_categorical"]
    assert list(category_dirs) == metadata_doc["categorical_columns"]
    for name, category_dir in category_dirs.items():
        lines = [
            line
            for part in Path(urlparse(category_dir).path).glob("*.json")
            for line in part.read_text().splitlines()
        ]
        expected_categories = sorted(set(prepared[name].drop_null().to_pylist()))
        assert (
            sorted(json.loads(line)["category"] for line in lines)
            == expected_categories
        )
    prepared_lineage = (
        workspace.log("lineage").read().where("dataset = 'prepared'").first()
    )
    with case_sensitive(spark):
        assert (
            prepared_lineage.digest
            == workspace.table("prepared")
            .read()
            .selectExpr(content_digest(columns))
            .first()[0]
        )
    lineage = (
        workspace.log("lineage")
        .read()
        .select("dataset", "n_rows", "n_columns", "source")
        .collect()
    )
    assert sorted(lineage) == [
        ("prepared", *prepared.shape, "the source"),
        ("raw", raw_df.count(), 80, "the source"),
    ]


def test_manifest_is_independent_of_partitioning(spark, tiny_tables_dir, tmp_path):
    repartitioned_df = read_table(spark, tiny_tables_dir, "listings").repartition(5)
    manifest = collect_records(metadata.dataset_manifest(spark, tiny_tables_dir))
    rebuilt_manifest_df = metadata.dataset_manifest(
        spark, override_tables(tiny_tables_dir, tmp_path, listings=repartitioned_df)
    )
    assert_same_records(collect_records(rebuilt_manifest_df), manifest)
    first_listing = min(
        read_table_records(tiny_tables_dir, "listings"),
        key=lambda row: (row["scrape_id"], row["id"]),
    )
    assert [record["scrape_date"] for record in manifest] == [
        first_listing["last_scraped"]
    ] * 2


def test_split_uses_first_valid_row_per_listing(spark, tables_dir):
    listings_pdf = (
        features.split_listings(spark, tables_dir)
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )
    expected_pdf = get_first_prepared_rows(tables_dir).rename(
        columns={"latitude": "lat", "longitude": "lon"}
    )
    assert listings_pdf.drop(columns="split").equals(
        expected_pdf[["scrape_id", "lat", "lon", "high_occupancy"]]
    )
    assert_stratified(listings_pdf)


def test_daily_build_matches_sql_on_union_of_stored_and_downloaded_rows(
    spark, tables_dir, tmp_path
):
    downloaded_rows = sorted(
        read_downloaded_records(tables_dir), key=itemgetter("file_id")
    )
    keyed_rows = [
        row
        for row in read_table_records(tables_dir, "listings") + downloaded_rows
        if row["id"] and row["scrape_id"]
    ]
    distinct_rows = sorted(
        {itemgetter(*LISTING_TYPES)(row): row for row in keyed_rows}.values(),
        key=itemgetter("scrape_id"),
    )
    # Assign each row a unique scrape_id in precedence order so the SQL for stored listings can be reused.
    renumbered_df = create_input_df(
        spark,
        "listings",
        [row | {"scrape_id": index} for index, row in enumerate(distinct_rows)],
    )
    expected_pdf = get_first_prepared_rows(
        override_tables(tables_dir, tmp_path / "raw", listings=renumbered_df)
    )

    actual_df = features.daily_feature_build(spark, tables_dir)
    listings_pdf = (
        actual_df.toPandas().set_index("listing_id", verify_integrity=True).sort_index()
    )
    assert_stratified(listings_pdf)
    assert listings_pdf[["price", "high_occupancy"]].equals(
        expected_pdf[["price", "high_occupancy"]]
    )
    assert list(listings_pdf.scrape_id) == [
        distinct_rows[index]["scrape_id"] for index in expected_pdf.scrape_id
    ]

    split_pdf = expected_pdf.assign(
        split=listings_pdf.split, lat=expected_pdf.latitude, lon=expected_pdf.longitude
    ).reset_index()
    features_df = spark.createDataFrame(pa.Table.from_pandas(split_pdf))
    split_dir = override_tables(
        tables_dir, tmp_path / "split", feature_rows=features_df
    )
    assert_matches_sql(
        actual_df.select(*PASS_THROUGH_COLUMNS, "features"),
        features_sql.ENCODED_FEATURES,
        split_dir,
    )


def test_cli_applies_config_and_resumes_from_incomplete_stage(
    workspace, tiny_tables_dir, tmp_path
):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        'test_share = 0.5\nfeatures = ["price", "city"]\ncategorical_features = ["city"]'
    )
    command = [
        "features",
        "--tables",
        tiny_tables_dir,
        "--workspace",
        workspace.root.path,
    ]
    command += [
        "--config",
        str(config_path),
        "--run-key",
        "daily/2025-01-29T02:00:00.5",
    ]
    with stopping_at(feature_job, "encode"):
        cli.main(command)
    cli.main(command)

    assert all(
        len(workspace.table(name).location.names()) == 1
        for name in ("raw", "prepared", "features", "encoded")
    )
    metadata_doc = workspace.document("metadata").read()
    assert metadata_doc["standard_scaler_features"] == ["price"] and metadata_doc[
        "n_test"
    ] - metadata_doc["n_train"] in (0, 1)
    assert workspace.table("encoded").read().columns == [
        "listing_id",
        "split",
        "lat",
        "lon",
        *metadata_doc["input_names"],
    ]
    assert (
        sum(row.n for row in workspace.table("reports/class_balance").read().collect())
        == metadata_doc["n_train"]
    )
    for report in ("reports/correlation", "reports/information_gain"):
        assert workspace.table(report).read().count() == len(
            metadata_doc["input_names"]
        )


def test_cli_lists_queries_and_saves_results(spark, tiny_tables_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "class_balance" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "class_balance",
            "--tables",
            tiny_tables_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.parametrize(
    "settings",
    ["test_share = 1.0", "features = ['price']", "n_folds = 1", "target = 'price'"],
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Config.from_toml(settings)


def test_model_store_raises_on_missing_tables_directory(workspace, tmp_path):
    with pytest.raises(FileNotFoundError):
        ModelStore(workspace, str(tmp_path / "mistyped"))


def test_nightly_pipeline_resumes_without_duplicate_versions_or_predictions(
    workspace, tables_dir
):
    def run_pipeline():
        return run_nightly_pipeline(workspace, tables_dir, config, "tonight")

    config = Config(read_downloads=False)
    with stopping_at(ModelStore, "log_runs"):
        run_pipeline()
    with stopping_at(
        Location, "write_text", lambda location, _: location.path.endswith("/promote")
    ):
        run_pipeline()
    with stopping_at(
        LogTable,
        "append",
        lambda log, *_: log.location.path.endswith("/prediction_runs"),
    ):
        run_pipeline()
    scored_pdf = (
        run_pipeline()
        .join(feature_job.read_labels(workspace, config), "listing_id")
        .toPandas()
    )

    versions_before = read_table_records(tables_dir, "model_versions")
    new_version = (
        max(
            row["model_version"]
            for row in versions_before
            if row["model_name"] == config.model_name
        )
        + 1
    )
    versions_after = collect_records(ModelStore(workspace).versions())
    version_by_alias = {
        row["model_alias"]: row["model_version"]
        for row in versions_after
        if row["model_name"] == config.model_name
    }
    assert len(versions_after) == len(
        versions_before
    ) + 1 and version_by_alias.keys() == {None, "champion"}
    assert_same_records(
        *(
            [row for row in rows if row["model_name"] != config.model_name]
            for rows in (versions_after, versions_before)
        )
    )
    assert (
        set(scored_pdf.model_version) == {version_by_alias["champion"]} == {new_version}
    )
    assert workspace.log("promotions").read().first().champion_version < new_version

    assert len(scored_pdf) == math.ceil(
        3 * len(get_first_prepared_rows(tables_dir)) / 10
    )
    assert workspace.spark.read.parquet(
        (workspace.root / "predictions").path
    ).count() == len(scored_pdf)
    assert [
        row.n_predictions for row in workspace.log("prediction_runs").read().collect()
    ] == [len(scored_pdf)]
    assert pairwise_auc(scored_pdf.high_occupancy, scored_pdf.score) > 0.7


def test_scoring_reads_csv_preserves_existing_partitions_and_adds_none_on_failure(
    spark, workspace, tiny_tables_dir, tmp_path
):
    store = ModelStore(workspace, tiny_tables_dir)
    output_dir = tmp_path / "predictions"
    config = Config(
        features_path=table_path(tiny_tables_dir, "encoded_rows"),
        output_path=str(output_dir),
    )
    encoded_df = read_table(spark, tiny_tables_dir, "encoded_rows")
    write_features(
        encoded_df.select(encoded_df.columns[::-1]), str(tmp_path / "reordered.csv")
    )
    write_features(
        encoded_df.selectExpr("listing_id", "'dear' AS price"),
        str(tmp_path / "spoilt.csv"),
    )

    parquet_predictions = collect_records(score_features(store, config, "first"))
    csv_predictions_df = score_features(
        store, replace(config, features_path=str(tmp_path / "reordered.csv")), "second"
    )
    assert_same_records(collect_records(csv_predictions_df), parquet_predictions)
    with pytest.raises(Exception, match="dear"):
        score_features(
            store, replace(config, features_path=str(tmp_path / "spoilt.csv")), "third"
        )
    assert len(list(output_dir.glob("ts=*"))) == 2 and spark.read.parquet(
        str(output_dir)
    ).count() == 2 * len(parquet_predictions)


def test_prediction_run_log_matches_written_outputs(spark, tiny_tables_dir):
    challenger, champion = sorted(
        predictions.prediction_run_log(spark, tiny_tables_dir).collect()
    )
    assert (challenger.model_alias, champion.model_alias) == ("challenger", "champion")
    assert challenger.output_path != champion.output_path
    for run in (challenger, champion):
        assert re.fullmatch(r"predictions_\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", run.run_name)
        assert re.search(r"/ts=\d{8}_\d{6}$", run.output_path)
        output_stats_df = spark.read.parquet(run.output_path).selectExpr(
            "count(*)", "sum(prediction)", "max(model_version)"
        )
        assert output_stats_df.first() == (
            run.n_predictions,
            run.n_predicted_high,
            run.model_version,
        )


def test_lookup_responses_contain_matching_predictions(spark, tables_dir):
    results_by_request = defaultdict(list)
    for row in collect_records(predictions.predict_by_id(spark, tables_dir)):
        results_by_request[row.pop("request_id")].append(row)
    request_bodies = {
        row["request_id"]: row["body"]
        for row in read_table_records(tables_dir, "api_requests")
    }
    response_rows = predictions.lookup_responses(spark, tables_dir).collect()
    assert set(results_by_request) <= {
        response_row.request_id for response_row in response_rows
    }
    for response_row in response_rows:
        response, found_ids = json.loads(response_row.response), {
            row["listing_id"] for row in results_by_request[response_row.request_id]
        }
        requested_ids = [
            str(raw_id)
            for raw_id in json.loads(request_bodies[response_row.request_id])["ids"]
            if raw_id is not None
        ]
        missing_ids = [
            raw_id
            for raw_id in requested_ids
            if not (raw_id.strip().isdigit() and int(raw_id) in found_ids)
        ]
        assert_same_records(
            response["results"], results_by_request[response_row.request_id]
        )
        assert (
            (response["count"], response["missing_ids"])
            == (len(found_ids), missing_ids)
            == response_row[1:3]
        )
