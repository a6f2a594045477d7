"""Nightly pipeline: build features, retrain and promote, then score with the selected model."""

from pyspark.sql import DataFrame

from staycast.config import Config
from staycast.models.store import ModelStore
from staycast.plans.features import build_features, load_encoder, read_labels
from staycast.plans.retraining import resume_search, retrain
from staycast.plans.scoring import score_features
from staycast.session import case_sensitive
from staycast.sources.workspace import Workspace


def retrain_on_workspace(store: ModelStore, config: Config, run_key: str) -> DataFrame:
    """Run `retrain` on the feature job's output tables in the store's workspace."""
    workspace = store.workspace
    with case_sensitive(workspace.spark):
        encoded_df = workspace.table("encoded").read()
        labels_df = read_labels(workspace, config)
        return retrain(
            store, encoded_df, labels_df, config, run_key, load_encoder(workspace)
        )


def resume_search_on_workspace(
    store: ModelStore, config: Config, run_key: str
) -> DataFrame:
    """Run `resume_search` on the feature job's output tables in the store's workspace."""
    workspace = store.workspace
    with case_sensitive(workspace.spark):
        encoded_df = workspace.table("encoded").read()
        labels_df = read_labels(workspace, config)
        return resume_search(
            store, encoded_df, labels_df, config, run_key, load_encoder(workspace)
        )


def run_nightly_pipeline(
    workspace: Workspace, tables_dir: str, config: Config, run_key: str
) -> DataFrame:
    """Run the jobs in sequence, stopping at the first failure, and return the test set predictions."""
    store = ModelStore(workspace, tables_dir)
    build_features(workspace, tables_dir, config, run_key)
    retrain_on_workspace(store, config, run_key)
    return score_features(store, config, run_key)
