"""Tests for serving requests using only a workspace, and for scoring new downloads."""

import json
from dataclasses import replace

import pytest

from staycast import cli
from staycast.config import Config
from staycast.listings.cleaning import apply_rules, compute_fill_values
from staycast.listings.rules import FILL_STRATEGIES, IS_USABLE
from staycast.models.store import ModelStore
from staycast.plans.features import build_features, encode
from staycast.plans.nightly import retrain_on_workspace
from staycast.plans.scoring import score_features
from staycast.plans.serving import load_servable_model, serve_requests
from staycast.queries import predictions
from staycast.queries.predictions_sql import PRICE_ADVICE
from staycast.schemas import FEATURES, TABLE_SCHEMAS
from staycast.serving.validation import RANGES
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace
from tests.plain_csv import read_downloaded_records
from tests.support import collect_records, run_sql, create_input_df, override_tables

CONFIG = Config(read_downloads=False, n_trials=0)


@pytest.fixture(scope="module")
def trained(spark, tiny_tables_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")))
    build_features(workspace, tiny_tables_dir, CONFIG, "first")
    retrain_on_workspace(ModelStore(workspace), CONFIG, "first")
    return workspace


@pytest.fixture(scope="module")
def batch_scores(trained):
    config = replace(CONFIG, features_path=trained.table("encoded").current().path)
    return dict(
        score_features(ModelStore(trained), config, "batch")
        .select("listing_id", "score")
        .collect()
    )


def test_id_listing_and_record_requests_match_batch_score(spark, trained, batch_scores):
    feature_record = next(
        row
        for row in collect_records(
            trained.table("features")
            .read()
            .filter("split = 'test' AND city = 'Buenos Aires'")
            .dropna()
        )
        if all(rule.low <= row[name] <= rule.high for name, rule in RANGES.items())
    )
    listing_id = feature_record["listing_id"]
    encoded_records = collect_records(
        trained.table("encoded").read().filter(f"listing_id = {listing_id}")
    )
    bodies = [
        ("ids", {"ids": [listing_id, 5]}),
        ("listing", {name: feature_record[name] for name in FEATURES}),
        ("records", {"records": encoded_records}),
        ("listing", feature_record | {"property_type": "Moon base"}),
        ("ids", []),
    ]
    requests = [
        {"request_id": i, "request_kind": kind, "body": json.dumps(body)}
        for i, (kind, body) in enumerate(bodies)
    ]
    serving_workspace = Workspace(spark, trained.root.path)
    serve_requests(
        serving_workspace,
        create_input_df(spark, "api_requests", requests),
        CONFIG,
        "now",
    )

    for request_id, kind in enumerate(("ids", "listing", "records")):
        responses_df = (
            serving_workspace.log(f"answers/{kind}")
            .read()
            .select("request_id", "score", "model_version")
        )
        assert responses_df.collect() == [(request_id, batch_scores[listing_id], 1)]
    assert serving_workspace.log("reports/missing_ids").read().collect() == [(0, 5)]
    invalid_requests = sorted(
        serving_workspace.log("reports/invalid_requests").read().collect()
    )
    assert invalid_requests == [
        (3, "invalid_fields", ["property_type"]),
        (4, "no_id_list", None),
    ]


def test_downloads_are_scored_from_workspace_without_training_tables(
    trained, tiny_tables_dir, tmp_path
):
    for name in ("listing_files", "exchange_rates"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_tables_dir}/{name}.parquet")
    cli.main(
        ["score-downloads", "--tables", str(tmp_path), "--workspace", trained.root.path]
    )
    prediction_run = (
        trained.log("prediction_runs")
        .read()
        .filter("features_uri LIKE '%listing_files%'")
        .first()
    )
    counts = trained.log("reports/dropped_records").read().first()
    assert (
        0
        < trained.spark.read.parquet(prediction_run.output_path).count()
        <= counts.n_records - counts.n_dropped
    )


def test_champion_keeps_its_encoder_after_features_are_reencoded(trained, batch_scores):
    squared_price_df = (
        trained.table("features")
        .read()
        .selectExpr("* EXCEPT (price)", "price * price AS price")
    )
    encode(trained, squared_price_df, CONFIG)
    rescored_df = score_features(ModelStore(trained), CONFIG, "after").select(
        "listing_id", "score"
    )
    assert dict(rescored_df.collect()) == batch_scores


def test_load_servable_model_raises_without_champion_or_encoder(
    workspace, tiny_tables_dir
):
    with pytest.raises(LookupError, match="no champion"):
        load_servable_model(ModelStore(workspace), CONFIG)
    with pytest.raises(LookupError, match="without its encoder"):
        load_servable_model(ModelStore(workspace, tiny_tables_dir), CONFIG)


def test_download_scoring_uses_latest_usable_record_per_listing(
    spark, tables_dir, tmp_path
):
    downloaded_records = [
        row
        for row in read_downloaded_records(tables_dir)
        if None not in (row["id"], row["scrape_id"])
    ]
    schema = f"{TABLE_SCHEMAS['listings']}, file_id bigint, record_no int"
    usable_df = spark.createDataFrame(downloaded_records, schema).filter(IS_USABLE)
    latest_by_id = {
        row.id: row
        for row in usable_df.orderBy("scrape_id", "file_id", "record_no").collect()
    }
    fill_values = compute_fill_values(
        read_table(spark, tables_dir, "listings"), list(FILL_STRATEGIES)
    )
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    features_df = read_table(spark, tables_dir, "feature_rows")
    cleaned_df = apply_rules(
        spark.createDataFrame(latest_by_id.values(), usable_df.schema),
        rates_df,
        fill_values,
        FEATURES,
    )
    test_df = cleaned_df.selectExpr(
        "-listing_id AS listing_id", "'test' AS split", *FEATURES
    )
    input_dir = override_tables(
        tables_dir,
        tmp_path,
        feature_rows=features_df.unionByName(test_df, allowMissingColumns=True),
    )
    sql = f"SELECT -listing_id, price, score FROM ({PRICE_ADVICE}) WHERE listing_id < 0 ORDER BY 1"
    expected = run_sql(sql, input_dir)

    actual = (
        predictions.score_new_downloads(spark, tables_dir)
        .orderBy("listing_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["listing_id"] == sorted(latest_by_id)
    assert actual["file_id"] == [
        latest_by_id[listing_id].file_id for listing_id in sorted(latest_by_id)
    ]
    for name in ("price", "score"):
        assert actual[name] == pytest.approx(expected[name].to_pylist())
