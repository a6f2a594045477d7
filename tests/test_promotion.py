"""Test model registration and promotion in a persistent store, and resuming searches. Run logs are synthetic."""

from dataclasses import asdict
from datetime import datetime

import pytest

from staycast import cli
from staycast.models.store import ModelStore
from staycast.models.training import ForestParams
from staycast.plans import promotion
from staycast.queries import registry
from staycast.sources.locations import Location
from staycast.sources.tables import read_table
from tests.support import (
    assert_same_records,
    collect_records,
    stopping_at,
    create_input_df,
    read_table_records,
)


def make_run(run_id, day, **overrides):
    defaults = {"model_name": "m", "run_kind": "challenger", "run_status": "finished"}
    return {
        "run_id": run_id,
        "started_at": datetime(2025, 1, day),
        **defaults,
        **overrides,
    }


def make_trial(search_id, number, day, run_id=None, **overrides):
    params = asdict(ForestParams(max_depth=35))
    defaults = {
        "parent_run_id": search_id,
        "trial_number": number,
        "params": params,
        "cv_auc": 0.1,
    }
    return make_run(
        run_id or f"{search_id}{number}", day, run_kind="trial", **defaults | overrides
    )


def replay_runs_sequentially(runs):
    history = []
    eligible_runs = [
        row
        for row in runs
        if row["run_status"] == "finished" and row["run_kind"] != "trial"
    ]
    for row in sorted(
        eligible_runs, key=lambda row: (row["started_at"], row["run_id"])
    ):
        model_versions = [
            version for version in history if version["model_name"] == row["model_name"]
        ]
        version_by_alias = {
            version["model_alias"]: version for version in model_versions
        }
        champion = version_by_alias.get("champion")
        new_version = len(model_versions) + 1
        version_by_alias.get("challenger", {})["model_alias"] = None
        if champion is None:
            decision, alias = "initial", "champion"
        elif None in (row["test_auc"], champion["test_auc"]):
            decision, alias = "no_metric", "challenger"
        elif row["test_auc"] > champion["test_auc"]:
            decision, alias, champion["model_alias"] = "promoted", "champion", None
        else:
            decision, alias = "kept", None
        champion_before = champion and champion["model_version"]
        champion_after = new_version if alias == "champion" else champion_before
        outcome = {
            "decision": decision,
            "champion_before": champion_before,
            "champion_after": champion_after,
        }
        run_fields = {name: row[name] for name in ("model_name", "run_id", "test_auc")}
        history.append(
            run_fields | outcome | {"model_version": new_version, "model_alias": alias}
        )
    return history


def test_registry_replay_matches_sequential_reference(spark, tables_dir):
    expected = replay_runs_sequentially(read_table_records(tables_dir, "training_runs"))
    assert_same_records(
        collect_records(registry.replay_model_registry(spark, tables_dir)), expected
    )


def test_registration_and_promotion_are_resumable_and_idempotent(
    spark, workspace, tmp_path
):
    aucs = [0.7, 0.7, 0.8, None, 0.75, 0.8, None]
    runs_df = create_input_df(
        spark,
        "training_runs",
        [make_run(f"run{day}", day, test_auc=auc) for day, auc in enumerate(aucs, 1)],
    )
    runs_df.write.parquet(str(tmp_path / "training_runs.parquet"))
    store = ModelStore(workspace)
    promotion.register_model_versions(store, runs_df.filter("day(started_at) <= 4"))
    with stopping_at(Location, "write_text"):
        promotion.promote_model_versions(store, runs_df)
    assert store.holder("m", "champion").model_version == 1
    for command in ("register", "promote", "register", "promote"):
        cli.main(
            [command, "--tables", str(tmp_path), "--workspace", workspace.root.path]
        )
    store.replace_versions(store.versions())

    assert sorted(
        store.history()
        .select("model_version", "decision", "champion_after", "model_alias")
        .collect()
    ) == [
        (1, "initial", 1, None),
        (2, "kept", 1, None),
        (3, "promoted", 3, "champion"),
        (4, "no_metric", 3, None),
        (5, "kept", 3, None),
        (6, "kept", 3, None),
        (7, "no_metric", 3, "challenger"),
    ]


def test_input_names_are_inferred_from_forest_and_required_for_serving(
    workspace, tiny_tables_dir
):
    store = ModelStore(workspace, tiny_tables_dir)
    champion = store.resolve()
    store.replace_versions(store.versions().limit(0))
    promotion.register_model_versions(
        store, store.runs().filter(f"run_id = '{champion.run_id}'")
    )
    used_input_names = {node.input_name for node in champion.forest.nodes.collect()} - {
        ""
    }
    assert store.resolve().forest.input_names == sorted(used_input_names)
    versions_without_inputs_df = store.versions().selectExpr(
        "* EXCEPT (input_names)", "slice(input_names, 1, 0) AS input_names"
    )
    store.replace_versions(versions_without_inputs_df)
    with pytest.raises(LookupError, match="no input names"):
        store.resolve()
