"""Score listings directly from downloads, using the model and preprocessing artifacts saved by earlier jobs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from staycast.config import Config
from staycast.listings import rules
from staycast.listings.cleaning import apply_rules
from staycast.listings.identity import HAS_KEYS
from staycast.models.store import ModelStore
from staycast.operators.dedup import deduplicate_by_key
from staycast.plans.features import load_encoder, load_fill_values
from staycast.plans.scoring import publish_predictions
from staycast.runtime import create_local_df, materialize
from staycast.schemas import ID
from staycast.serving.predictions import predict_unencoded
from staycast.sources.downloads import parse_downloads

logger = logging.getLogger(__name__)

_PASS_THROUGH_EXPRS = (
    ID,
    "scrape_id",
    "file_id",
    "latitude AS lat",
    "longitude AS lon",
    "price",
)
_OUTPUT_SCHEMA = f"""{ID} bigint, scrape_id bigint, file_id bigint, lat double, lon double, price double, prediction int,
              score double, model_version bigint"""


def score_downloads(
    store: ModelStore,
    files_df: DataFrame,
    rates_df: DataFrame,
    source: str,
    config: Config,
    run_key: str,
) -> DataFrame:
    """Score each listing's latest valid record in `files_df`, then publish and return the predictions with provenance.

    Missing values are imputed with the workspace's saved fill values. Inputs are encoded with the model's encoder,
    falling back to the workspace's. Nothing is fitted, so each listing is scored independently. Invalid records are
    counted in `reports/dropped_records`. If no model is found, nothing is written and the result is empty.
    """
    workspace = store.workspace
    empty_df = create_local_df(store.workspace.spark, [], _OUTPUT_SCHEMA)
    model = store.resolve(config.model_name, config.model_alias)
    if model is None:
        logger.warning(
            "%s has no %s to score with; skipping",
            config.model_name,
            config.model_alias,
        )
        return empty_df

    is_valid_expr = f"problem IS NULL AND {HAS_KEYS} AND {rules.IS_USABLE}"
    parsed_df = parse_downloads(files_df).filter("record_no IS NOT NULL")
    records_df = materialize(parsed_df.selectExpr("*", f"{is_valid_expr} AS is_kept"))
    counts_df = records_df.selectExpr(
        "count(*) AS n_records", "count_if(NOT is_kept) AS n_dropped"
    )
    workspace.log("reports/dropped_records").append(run_key, counts_df)

    latest_df = deduplicate_by_key(
        records_df.filter("is_kept"),
        ["id"],
        ["scrape_id DESC", "file_id DESC", "record_no DESC"],
    )
    cleaned_df = apply_rules(
        latest_df, rates_df, load_fill_values(workspace), config.features
    )
    model_with_encoder = replace(
        model, encoder=model.encoder or load_encoder(workspace)
    )
    predictions_df = materialize(
        predict_unencoded(cleaned_df, _PASS_THROUGH_EXPRS, model_with_encoder).select(
            empty_df.columns
        )
    )
    publish_predictions(workspace, predictions_df, model, source, config, run_key)
    return predictions_df
