"""DuckDB reference SQL for the model registry and experiment log queries."""

_TRIAL_CTES = """
trials AS (
    SELECT * FROM training_runs
    WHERE run_kind = 'trial' AND run_status = 'finished'
      AND parent_run_id IS NOT NULL AND trial_number IS NOT NULL AND cv_auc IS NOT NULL)"""

PROMOTION_DECISIONS = """
WITH holders AS (
    SELECT v.model_name, model_alias, model_version, test_auc
    FROM model_versions v LEFT JOIN training_runs USING (run_id)
    QUALIFY model_version = max(model_version) OVER (PARTITION BY v.model_name, model_alias))
SELECT model_name, a.model_version AS champion_version, b.model_version AS challenger_version,
       a.test_auc AS champion_auc, b.test_auc AS challenger_auc,
       CASE WHEN champion_version IS NULL THEN 'no_champion' WHEN challenger_version IS NULL THEN 'no_challenger'
            WHEN challenger_auc > champion_auc THEN 'promoted' WHEN challenger_auc <= champion_auc THEN 'kept'
            ELSE 'no_metric' END AS decision,
       CASE WHEN decision = 'promoted' THEN challenger_version ELSE champion_version END AS champion_after,
       CASE WHEN decision LIKE 'no%' THEN challenger_version END AS challenger_after
FROM (SELECT DISTINCT model_name FROM model_versions)
LEFT JOIN (FROM holders WHERE model_alias = 'champion') a USING (model_name)
LEFT JOIN (FROM holders WHERE model_alias = 'challenger') b USING (model_name)"""

REGISTRY_WITH_LATEST_RUNS = """
WITH newest AS (
    SELECT model_name, run_id FROM training_runs WHERE run_status = 'finished' AND run_kind <> 'trial'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, run_id DESC) = 1),
grown AS (
    SELECT model_name, model_version, run_id, model_alias, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name,
           (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions v WHERE v.model_name = newest.model_name),
           run_id, NULL, true
    FROM newest ANTI JOIN model_versions USING (model_name, run_id)),
marked AS (
    SELECT grown.*, max(model_version) FILTER (newest.run_id IS NOT NULL) OVER model AS chosen,
           max(model_version) FILTER (model_alias = 'champion') OVER model AS champion
    FROM grown LEFT JOIN newest USING (model_name, run_id) WINDOW model AS (PARTITION BY model_name))
SELECT model_name, model_version, run_id,
       CASE WHEN chosen IS NULL OR chosen = champion THEN model_alias
            WHEN champion IS NULL THEN CASE WHEN model_version = chosen THEN 'champion' ELSE model_alias END
            WHEN model_version = chosen THEN 'challenger'
            ELSE nullif(model_alias, 'challenger') END AS model_alias,
       is_new
FROM marked"""

LATEST_VERSION_PER_RUN = """
SELECT run_id, model_name, count(model_version) OVER (PARTITION BY run_id) AS n_versions, model_version, model_alias
FROM training_runs LEFT JOIN model_versions USING (run_id, model_name) WHERE run_kind <> 'trial'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_version DESC) = 1"""

TRIAL_IMPROVEMENTS = f"""
WITH {_TRIAL_CTES},
traced AS (
    SELECT run_id, parent_run_id, trial_number, cv_auc,
           max(cv_auc) OVER (PARTITION BY parent_run_id ORDER BY trial_number, run_id) AS best_auc
    FROM trials)
SELECT *, best_auc IS DISTINCT FROM lag(best_auc) OVER course AS improved,
       100 * nullif(abs(lag(best_auc) OVER course - best_auc), 0) / nullif(best_auc, 0) AS improvement_percent
FROM traced WINDOW course AS (PARTITION BY parent_run_id ORDER BY trial_number, run_id)"""

BEST_TRIALS = f"""
WITH {_TRIAL_CTES}
SELECT parent_run_id, count(*) OVER (PARTITION BY parent_run_id) AS n_trials, trial_number, cv_auc, params.*
FROM trials QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY cv_auc DESC, trial_number, run_id) = 1"""
