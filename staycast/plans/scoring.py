"""Batch scoring job: write the served model's predictions to a timestamp partition and log the run's lineage."""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame

from staycast.clock import PARTITION_FORMAT, RUN_NAME_FORMAT, utc_now
from staycast.config import Config
from staycast.functions.sql import literal
from staycast.models.examples import TEST
from staycast.models.store import ModelStore, ServedModel, derive_run_id
from staycast.runtime import create_local_df
from staycast.schemas import ID
from staycast.serving.predictions import predict_encoded, predict_unencoded
from staycast.session import case_sensitive
from staycast.sources.feature_files import read_features_with_ids
from staycast.sources.locations import Location
from staycast.sources.outputs import LogTable
from staycast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

PREDICTION_COLUMNS = (ID, "prediction", "score", "model_version")
PREDICTION_SCHEMA = f"{ID} bigint, prediction int, score double, model_version bigint"
RUN_LOG_SCHEMA = """
    model_name string, model_alias string, model_version bigint, model_run_id string, n_predictions bigint,
    n_predicted_high bigint, run_name string, features_uri string, output_path string"""


class PredictionTable:
    """Parquet table of predictions with one atomically written `ts=YYYYmmdd_HHMMSS` partition per run."""

    def __init__(self, workspace: Workspace, location: Location) -> None:
        self.workspace = workspace
        self._partitions = LogTable(location, key_name="ts")

    def append(self, run_id: str, predictions: DataFrame) -> datetime:
        """Write the run's partition idempotently and return its UTC timestamp."""
        scored_at = self._claim_time(run_id)
        self._partitions.append(
            scored_at.strftime(PARTITION_FORMAT),
            predictions.select(*PREDICTION_COLUMNS),
        )
        return scored_at

    def path_of(self, scored_at: datetime) -> str:
        return self._partitions.entry(scored_at.strftime(PARTITION_FORMAT)).path

    def read(self, scored_at: datetime | None = None) -> DataFrame:
        """Read all predictions, or only the `scored_at` partition if given."""
        return self._partitions.read(
            scored_at and scored_at.strftime(PARTITION_FORMAT), PREDICTION_SCHEMA
        )

    def _claim_time(self, run_id: str) -> datetime:
        """Reserve an unused partition timestamp, at one-second resolution. Retries of a run reuse its timestamp."""
        checkpoint = self.workspace.progress(run_id, "scored_at")
        while not checkpoint.exists():
            now = utc_now()
            partition_value = now.strftime(PARTITION_FORMAT)
            claim_file = self._partitions.location / "_claims" / partition_value
            if claim_file.exists() or self._partitions.entry(partition_value).exists():
                time.sleep(1 - now.microsecond / 1e6)
            else:
                claim_file.write_text(run_id)
                checkpoint.write_text(partition_value)
        return datetime.strptime(checkpoint.read_text(), PARTITION_FORMAT)


def score_features(store: ModelStore, config: Config, run_key: str) -> DataFrame:
    """Score a feature set (only its test rows if it has a `split` column) and return the persisted predictions.

    Defaults to the workspace's features, encoded with the model's training-time encoder when available. If no model
    version has the configured alias, nothing is written and an empty DataFrame is returned.
    """
    workspace = store.workspace
    spark = store.workspace.spark
    model = store.resolve(config.model_name, config.model_alias)
    if model is None:
        logger.warning(
            "%s has no %s to score with; skipping",
            config.model_name,
            config.model_alias,
        )
        return create_local_df(spark, [], PREDICTION_SCHEMA)

    if model.encoder and not config.features_path:
        table = workspace.table("features")
        predictions = predict_unencoded(table.read().filter(TEST), [ID], model)
        return publish_predictions(
            workspace, predictions, model, table.current().path, config, run_key
        )

    features_path = config.features_path or workspace.table("encoded").current().path
    with case_sensitive(spark):
        features = read_features_with_ids(spark, features_path)
        input_df = features.filter(TEST) if "split" in features.columns else features
        return publish_predictions(
            workspace,
            predict_encoded(input_df, model),
            model,
            features_path,
            config,
            run_key,
        )


def publish_predictions(
    workspace: Workspace,
    predictions: DataFrame,
    model: ServedModel,
    features_path: str,
    config: Config,
    run_key: str,
) -> DataFrame:
    """Write `predictions` to a timestamp partition, log the run after the write, and return the persisted rows."""
    run_id = derive_run_id(
        model.name, model.alias, model.version, features_path, run_key
    )
    output_dir = (
        Location(workspace.spark, config.output_path)
        if config.output_path
        else workspace.root / "predictions"
    )
    output_table = PredictionTable(workspace, output_dir)
    scored_at = output_table.append(run_id, predictions)
    published_df = output_table.read(scored_at)
    run_log_df = published_df.selectExpr(
        f"{literal(model.name)} AS model_name",
        f"{literal(model.alias)} AS model_alias",
        f"{model.version}L AS model_version",
        f"{literal(model.run_id)} AS model_run_id",
        "count(*) AS n_predictions",
        "count_if(prediction = 1) AS n_predicted_high",
        f"'predictions_{scored_at.strftime(RUN_NAME_FORMAT)}' AS run_name",
        f"{literal(features_path)} AS features_uri",
        f"{literal(output_table.path_of(scored_at))} AS output_path",
    )
    workspace.log("prediction_runs").append(run_id, run_log_df)
    return published_df
