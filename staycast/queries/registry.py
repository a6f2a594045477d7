"""Experiment log and model registry queries."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import literal
from staycast.models import registry
from staycast.models.store import ModelStore
from staycast.models.succession import DECISION_COLUMNS
from staycast.plans import promotion
from staycast.runtime import materialize
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace


def promote_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model's challenger with its champion, write the updated registry, and return the decisions."""
    store = ModelStore.over_tables(spark, tables_dir)
    versions_df = store.versions()
    decisions_df = materialize(registry.decide_promotions(versions_df, store.runs()))
    store.replace_versions(registry.apply_decisions(versions_df, decisions_df))
    return decisions_df


def register_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each model's latest finished run as champion or challenger, then write and return the registry."""
    store = ModelStore.over_tables(spark, tables_dir)
    latest_runs_df = store.with_input_names(
        registry.get_latest_finished_runs(store.runs())
    )
    versions_df = materialize(registry.register_runs(store.versions(), latest_runs_df))
    store.replace_versions(versions_df.drop("is_new"))
    return versions_df.select(
        "model_name", "model_version", "run_id", "model_alias", "is_new"
    )


def replay_model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a registry from the experiment log, older half first, and return each version's promotion decision."""
    workspace = Workspace.scratch(spark)
    runs_df = read_table(spark, tables_dir, "training_runs")
    median_started_at = runs_df.selectExpr(
        "string(percentile_approx(started_at, 0.5))"
    ).first()[0]
    for batch_df in (
        runs_df.filter(
            f"started_at <= CAST({literal(median_started_at)} AS TIMESTAMP_NTZ)"
        ),
        runs_df,
    ):
        promotion.register_model_versions(ModelStore(workspace), batch_df)
        promotion.promote_model_versions(ModelStore(workspace), batch_df)
    history_df = (
        ModelStore(workspace)
        .history()
        .join(runs_df.select("run_id", "test_auc"), "run_id")
    )
    return history_df.select(
        "model_name",
        "model_version",
        "run_id",
        "test_auc",
        *DECISION_COLUMNS,
        "model_alias",
    )


def latest_version_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each non-trial training run with its latest registered version and that version's alias."""
    runs_df = (
        read_table(spark, tables_dir, "training_runs")
        .filter("run_kind != 'trial'")
        .select("run_id", "model_name")
    )
    return registry.with_run_versions(
        runs_df, read_table(spark, tables_dir, "model_versions")
    )
