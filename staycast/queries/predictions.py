"""Batch and per-request predictions from the champion model. Predictions are empty if there is no champion."""

from pyspark.sql import DataFrame, SparkSession

from staycast.clock import new_run_key
from staycast.config import CHALLENGER, CHAMPION, Config
from staycast.listings.cleaning import compute_fill_values
from staycast.listings.rules import FILL_STRATEGIES
from staycast.models.examples import TRAIN
from staycast.models.store import ModelStore
from staycast.operators.encoding import Encoder, fit_encoder
from staycast.operators.sampling import sample_ids
from staycast.plans.features import save_encoder
from staycast.plans.fresh_listings import score_downloads
from staycast.plans.scoring import RUN_LOG_SCHEMA, score_features
from staycast.runtime import run_concurrently, materialize, ensure_min_partitions
from staycast.schemas import CATEGORICAL_FEATURES, ID, NUMERIC_FEATURES
from staycast.serving.lookups import (
    to_json_lines,
    score_lookups,
    parse_lookups,
    build_responses,
)
from staycast.serving.predictions import (
    OCCUPANCY_LEVEL_EXPR,
    expected_inputs,
    build_map_points,
    predict,
    predict_encoded,
)
from staycast.serving.pricing import price_advice
from staycast.serving.records import parse_record_requests, record_predictions
from staycast.serving.requests import get_rejected_requests
from staycast.serving.validation import (
    validate_listings,
    get_valid_listings,
    summarize_validation,
    count_violations,
)
from staycast.sources.tables import read_table, table_path

LOGGED_ALIASES = (CHAMPION, CHALLENGER, "shadow")


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write test set predictions to a new time partition, log the run, and return the partition's rows."""
    config = Config(features_path=table_path(tables_dir, "encoded_rows"))
    return score_features(
        ModelStore.over_tables(spark, tables_dir), config, new_run_key()
    )


def prediction_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test set with each assigned model alias and return the run log with each output's lineage."""
    store = ModelStore.over_tables(spark, tables_dir)
    run_key = new_run_key()
    for alias in LOGGED_ALIASES:
        score_features(
            store,
            Config(
                model_alias=alias, features_path=table_path(tables_dir, "encoded_rows")
            ),
            run_key,
        )
    return store.workspace.log("prediction_runs").read(schema=RUN_LOG_SCHEMA)


def listing_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's predicted occupancy level, validated coordinates and URL."""
    champion = ModelStore.over_tables(spark, tables_dir).resolve()
    return build_map_points(
        predict_encoded(read_table(spark, tables_dir, "encoded_rows"), champion)
    )


def sample_available_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a uniform sample of 500 listing IDs available for scoring."""
    return sample_ids(read_table(spark, tables_dir, "encoded_rows"), ID)


def predict_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the prediction and coordinates of every matched listing in each ID lookup."""
    champion = ModelStore.over_tables(spark, tables_dir).resolve()
    lookups_df = parse_lookups(read_table(spark, tables_dir, "api_requests"))
    return score_lookups(
        lookups_df, read_table(spark, tables_dir, "encoded_rows"), champion
    )


def lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the JSON responses to ID lookups, including unmatched entries, and write them as JSON Lines."""
    store = ModelStore.over_tables(spark, tables_dir)
    lookups_df = parse_lookups(read_table(spark, tables_dir, "api_requests"))
    responses_df = materialize(
        build_responses(
            lookups_df, read_table(spark, tables_dir, "encoded_rows"), store.resolve()
        )
    )
    store.workspace.table("lookup_responses").replace(
        to_json_lines(responses_df), file_format="text"
    )
    return responses_df


def predict_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each free-form feature record and write a report of the rejected requests."""
    store = ModelStore.over_tables(spark, tables_dir)
    champion = store.resolve()
    requests_df = read_table(spark, tables_dir, "api_requests")
    parsed_df = materialize(
        parse_record_requests(requests_df, expected_inputs(champion))
    )
    store.workspace.table("reports/rejected_records").replace(
        get_rejected_requests(parsed_df)
    )
    return record_predictions(parsed_df, champion).selectExpr(
        "request_id", "record_no", ID, "prediction", "score"
    )


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each submitted listing against the allowed ranges and values; return its status and failed fields."""
    return summarize_validation(_validate_listing_requests(spark, tables_dir))


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the submitted listings that fail validation, by field and error type."""
    return count_violations(_validate_listing_requests(spark, tables_dir))


def predict_validated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and score the valid submitted listings, and write a report of invalid ones and their failed fields."""
    store = ModelStore.over_tables(spark, tables_dir)
    validated_df, encoder, champion = run_concurrently(
        lambda: materialize(_validate_listing_requests(spark, tables_dir)),
        lambda: _fit_serving_encoder(spark, tables_dir),
        store.resolve,
    )
    store.workspace.table("reports/invalid_listings").replace(
        summarize_validation(validated_df).filter("NOT is_valid")
    )
    inputs_df = encoder.to_model_inputs(
        get_valid_listings(validated_df), ["request_id"], expected_inputs(champion)
    )
    return predict(inputs_df, champion).selectExpr(
        "request_id", "prediction", "score", OCCUPANCY_LEVEL_EXPR
    )


def score_new_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save imputation values and an encoder, then score downloaded listings using only those and the champion."""
    store = ModelStore.over_tables(spark, tables_dir)
    raw_df = read_table(spark, tables_dir, "listings")
    fill_values, encoder = run_concurrently(
        lambda: compute_fill_values(raw_df, list(FILL_STRATEGIES)),
        lambda: _fit_serving_encoder(spark, tables_dir),
    )
    store.workspace.document("metadata").merge({"fill_values": fill_values})
    save_encoder(store.workspace, encoder)
    files_df = read_table(spark, tables_dir, "listing_files")
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    return score_downloads(
        store,
        files_df,
        rates_df,
        table_path(tables_dir, "listing_files"),
        Config(),
        new_run_key(),
    )


def recommend_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest price within 50% of each listing's current price at which high occupancy is predicted."""
    encoder, champion = run_concurrently(
        lambda: _fit_serving_encoder(spark, tables_dir),
        ModelStore.over_tables(spark, tables_dir).resolve,
    )
    return price_advice(
        ensure_min_partitions(read_table(spark, tables_dir, "feature_rows")),
        encoder,
        champion,
    )


def _fit_serving_encoder(spark: SparkSession, tables_dir: str) -> Encoder:
    """Fit an encoder on the training split of `feature_rows`, since the supplied models do not include one."""
    train_df = read_table(spark, tables_dir, "feature_rows").filter(TRAIN)
    return fit_encoder(
        train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, slug_indicators=True
    )


def _validate_listing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    train_df = read_table(spark, tables_dir, "feature_rows").filter(TRAIN)
    return validate_listings(read_table(spark, tables_dir, "api_requests"), train_df)
