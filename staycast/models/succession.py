"""Batch registration and promotion of runs, with the same result as processing them sequentially.

A history is the registry plus each version's `decision` and the champion versions before and after it. Windows are
partitioned by model, so partition size depends on the number of trained versions rather than on data volume.
"""

from pyspark.sql import DataFrame

from staycast.clock import UTC_NOW_SQL
from staycast.config import CHALLENGER, CHAMPION
from staycast.models.registry import (
    FINISHED_FIT,
    IS_CHALLENGER,
    IS_CHAMPION,
    summarize_model_versions,
)
from staycast.operators.columns import union_all, with_columns

DECISION_COLUMNS = {
    "decision": "string",
    "champion_before": "bigint",
    "champion_after": "bigint",
}


def register_new_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Register a version for each new finished run, ordered by `started_at` and `run_id`.

    If a model has no champion, its first new version becomes champion with the decision `initial`. The others are
    `pending`, and the latest of them replaces the challenger.
    """
    new_runs = runs.filter(FINISHED_FIT).join(
        history, ["model_name", "run_id"], "left_anti"
    )
    run_window = "(PARTITION BY model_name ORDER BY started_at, run_id)"
    ranked_runs = new_runs.join(
        summarize_model_versions(history), "model_name", "left"
    ).selectExpr(
        "*",
        f"row_number() OVER {run_window} AS place",
        f"lead(run_id) OVER {run_window} IS NULL AS is_last",
    )
    new_versions = ranked_runs.selectExpr(
        "model_name",
        "coalesce(highest, 0L) + place AS model_version",
        "run_id",
        f"{UTC_NOW_SQL} AS created_at",
        "input_names",
        "IF(champion IS NULL AND place = 1, 'initial', 'pending') AS decision",
        f"CASE WHEN decision = 'initial' THEN '{CHAMPION}' WHEN is_last THEN '{CHALLENGER}' END AS model_alias",
        "CASE WHEN decision = 'initial' THEN model_version END AS champion_after",
    )
    latest_challenger = (
        f"max(IF({IS_CHALLENGER}, model_version, NULL)) OVER (PARTITION BY model_name)"
    )
    return with_columns(
        union_all([_with_challengers_pending(history), new_versions]),
        {
            "model_alias": f"IF({IS_CHALLENGER} AND model_version < {latest_challenger}, NULL, model_alias)"
        },
    )


def resolve_pending_promotions(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each pending version with the champion as of that version, and update the aliases accordingly.

    The decision is `promoted` if its test AUC is strictly higher. Otherwise it is `kept`: the champion stays and the
    version loses the challenger alias. If either AUC is null, the decision is `no_metric` and no alias changes.
    Versions of a model without a champion stay pending.
    """
    version_metrics = _with_challengers_pending(history).join(
        runs.select("run_id", "test_auc"), "run_id", "left"
    )
    champions = version_metrics.filter(IS_CHAMPION).selectExpr(
        "model_name", "struct(test_auc, 1L AS seniority, model_version) AS holder"
    )
    prior_window = "PARTITION BY model_name ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    best_prior = f"max(struct(test_auc, -model_version AS seniority, model_version)) OVER ({prior_window})"
    comparisons = (
        version_metrics.filter("decision = 'pending'")
        .join(champions, "model_name")
        .selectExpr(
            "model_name",
            "model_version",
            "test_auc",
            f"IF(holder.test_auc IS NULL, holder, greatest(holder, {best_prior})) AS rival",
        )
    )
    outcomes = comparisons.selectExpr(
        "model_name",
        "model_version",
        """CASE test_auc > rival.test_auc WHEN true THEN 'promoted' WHEN false THEN 'kept'
                ELSE 'no_metric' END AS outcome""",
        "rival.model_version AS rival",
    )
    history_with_outcomes = history.join(
        outcomes, ["model_name", "model_version"], "left"
    ).selectExpr(
        "*",
        "max(IF(outcome = 'promoted', model_version, NULL)) OVER (PARTITION BY model_name) AS winner",
    )
    column_updates = {
        "model_alias": f"""CASE WHEN model_version = winner THEN '{CHAMPION}'
                                WHEN IF({IS_CHAMPION}, winner IS NOT NULL, outcome != 'no_metric') THEN NULL
                                ELSE model_alias END""",
        "decision": "coalesce(outcome, decision)",
        "champion_before": "coalesce(rival, champion_before)",
        "champion_after": "coalesce(IF(outcome = 'promoted', model_version, rival), champion_after)",
    }
    return with_columns(history_with_outcomes, column_updates).select(history.columns)


def _with_challengers_pending(history: DataFrame) -> DataFrame:
    """Mark challengers without a decision as `pending`, to cover those registered outside `register_new_runs`."""
    return with_columns(
        history,
        {
            "decision": f"coalesce(decision, CASE WHEN {IS_CHALLENGER} THEN 'pending' END)"
        },
    )
