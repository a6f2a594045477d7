"""Table-backed model registry: run registration and champion/challenger promotion for all models at once."""

from pyspark.sql import DataFrame

from staycast.clock import UTC_NOW_SQL
from staycast.config import CHALLENGER, CHAMPION
from staycast.operators.columns import aggregate, with_columns
from staycast.operators.dedup import deduplicate_by_key

IS_CHAMPION = f"model_alias = '{CHAMPION}'"
IS_CHALLENGER = f"model_alias = '{CHALLENGER}'"
FINISHED_FIT = "run_status = 'finished' AND run_kind != 'trial'"


def with_run_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each run's version count (`n_versions`) within its model, and the number and alias of its latest version."""
    run_versions = aggregate(
        versions,
        ["run_id", "model_name"],
        "count(*) AS n_versions",
        "max(model_version) AS model_version",
        "max_by(model_alias, model_version) AS model_alias",
    )
    return runs.join(run_versions, ["run_id", "model_name"], "left").fillna(
        {"n_versions": 0}
    )


def get_latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the latest finished run for each model, excluding trials."""
    latest_runs = deduplicate_by_key(
        runs.filter(FINISHED_FIT), ["model_name"], ["started_at DESC", "run_id DESC"]
    )
    return latest_runs.select("model_name", "run_id")


def summarize_model_versions(versions: DataFrame) -> DataFrame:
    """Return the `highest` and `champion` version numbers for each model."""
    champion_expr = f"max(model_version) FILTER (WHERE {IS_CHAMPION}) AS champion"
    return aggregate(
        versions, ["model_name"], "max(model_version) AS highest", champion_expr
    )


def register_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert one run (`model_name`, `run_id`, `input_names`) per model and return the registry with an `is_new` flag.

    Registration is idempotent: an already registered run keeps its version. The version becomes champion if the model
    has none; otherwise it becomes the only challenger, unless it is already the champion.
    """
    registrations = (
        with_run_versions(runs, versions)
        .join(summarize_model_versions(versions), "model_name", "left")
        .selectExpr(
            "model_name",
            "run_id",
            "input_names",
            "n_versions = 0 AS is_new",
            "coalesce(model_version, highest + 1, 1L) AS version",
            f"IF(champion IS NULL OR champion = version, '{CHAMPION}', '{CHALLENGER}') AS new_alias",
        )
    )
    inserts = registrations.filter("is_new").selectExpr(
        "model_name",
        "version AS model_version",
        "run_id",
        "new_alias AS model_alias",
        f"{UTC_NOW_SQL} AS created_at",
        "input_names",
        "is_new",
    )
    alias_expr = """CASE WHEN model_version = version THEN new_alias
                    WHEN model_alias = new_alias THEN NULL ELSE model_alias END"""
    existing = versions.join(
        registrations.select("model_name", "version", "new_alias"), "model_name", "left"
    )
    return (
        with_columns(existing, {"model_alias": alias_expr, "is_new": "false"})
        .select(inserts.columns)
        .union(inserts)
    )


def decide_promotions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's champion and challenger, their logged test AUCs, the `decision` and the resulting aliases.

    Promotion requires a strictly higher AUC. Once compared, a version loses the challenger alias whatever the outcome.
    """
    alias_metrics = aggregate(
        versions.join(runs.select("run_id", "test_auc"), "run_id", "left"),
        ["model_name"],
        f"max(model_version) FILTER (WHERE {IS_CHAMPION}) AS champion_version",
        f"max(model_version) FILTER (WHERE {IS_CHALLENGER}) AS challenger_version",
        f"max_by(test_auc, model_version) FILTER (WHERE {IS_CHAMPION}) AS champion_auc",
        f"max_by(test_auc, model_version) FILTER (WHERE {IS_CHALLENGER}) AS challenger_auc",
    )
    return alias_metrics.selectExpr(
        "*",
        """CASE WHEN champion_version IS NULL THEN 'no_champion'
                WHEN challenger_version IS NULL THEN 'no_challenger'
                WHEN champion_auc IS NULL OR challenger_auc IS NULL THEN 'no_metric'
                WHEN challenger_auc > champion_auc THEN 'promoted'
                ELSE 'kept' END AS decision""",
        "IF(decision = 'promoted', challenger_version, champion_version) AS champion_after",
        "IF(decision IN ('promoted', 'kept'), NULL, challenger_version) AS challenger_after",
    )


def apply_decisions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update the registry's aliases from the output of `decide_promotions`. No versions are removed."""
    resolved = decisions.filter("decision IN ('promoted', 'kept')").select(
        "model_name", "champion_after"
    )
    alias_expr = f"""
        CASE WHEN model_version = champion_after THEN '{CHAMPION}'
             WHEN champion_after IS NOT NULL AND ({IS_CHAMPION} OR {IS_CHALLENGER}) THEN NULL
             ELSE model_alias END"""
    return with_columns(
        versions.join(resolved, "model_name", "left"), {"model_alias": alias_expr}
    ).select(versions.columns)
