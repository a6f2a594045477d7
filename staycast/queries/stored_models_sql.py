"""DuckDB reference SQL for the stored model queries."""

from staycast.queries.features_sql import UNPIVOTED_INPUTS_CTE
from staycast.queries.metrics_sql import METRIC_CTES
from staycast.queries.predictions_sql import listing_score_ctes


def _labelled_scores_sql(alias: str) -> str:
    return f"""
    SELECT '{alias}' AS run_id, split, listing_id, high_occupancy AS y, round(score, 9) AS s
    FROM encoded_rows JOIN occupancy_labels USING (listing_id) JOIN {alias}_scores ON row_key = listing_id"""


CHAMPION_EVALUATION = f"""
WITH RECURSIVE {UNPIVOTED_INPUTS_CTE}, {listing_score_ctes("champion")},
scored AS MATERIALIZED ({_labelled_scores_sql("champion")}), {METRIC_CTES}
SELECT split, total_n, total_bad, accuracy, "precision", recall, f1, auc, ks, avgpr_prob, brier, ece, mce
FROM summaries JOIN errors USING (split)"""

CHAMPION_CHALLENGER_COMPARISON = f"""
WITH RECURSIVE {UNPIVOTED_INPUTS_CTE}, {listing_score_ctes("champion")}, {listing_score_ctes("challenger")},
scored AS MATERIALIZED (
    FROM ({_labelled_scores_sql("champion")} UNION ALL {_labelled_scores_sql("challenger")}) WHERE split = 'test'),
{METRIC_CTES},
compared AS (
    SELECT model_name, (SELECT count(DISTINCT listing_id) FROM scored) AS n,
           (SELECT auc FROM ranking WHERE run_id = 'champion') AS champion_auc,
           (SELECT auc FROM ranking WHERE run_id = 'challenger') AS challenger_auc,
           (SELECT count(*) FROM (SELECT 1 FROM scored WHERE s >= 0.5 GROUP BY listing_id HAVING count(*) = 1))
               AS n_disagree
    FROM champion JOIN challenger USING (model_name))
SELECT *, CASE WHEN round(challenger_auc, 3) > round(champion_auc, 3) THEN 'challenger' ELSE 'champion' END AS winner
FROM compared"""

TOP_FEATURE_IMPORTANCES = """
WITH impure AS (SELECT *, 2 * n_high * (n_rows - n_high) / n_rows AS gini FROM forest_nodes),
decreases AS (
    SELECT p.run_id, p.tree_no, p.input_name, p.gini - l.gini - r.gini AS decrease,
           sum(decrease) OVER (PARTITION BY p.run_id, p.tree_no) AS of_tree
    FROM impure p
    JOIN impure l ON l.run_id = p.run_id AND l.tree_no = p.tree_no AND l.node_no = p.left_node
    JOIN impure r ON r.run_id = p.run_id AND r.tree_no = p.tree_no AND r.node_no = p.right_node),
shares AS (
    SELECT *, count(DISTINCT tree_no) OVER (PARTITION BY run_id) AS n_trees FROM decreases WHERE of_tree > 1e-9)
SELECT run_id, input_name, sum(decrease / of_tree / n_trees) AS importance,
       row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 9) DESC, input_name)::INT AS rank_no
FROM shares GROUP BY 1, 2 QUALIFY rank_no <= 20"""
