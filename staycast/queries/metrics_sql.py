"""DuckDB reference SQL for the exact metric queries."""

from staycast.evaluation.summary import MEASURES
from staycast.queries.cleaning_sql import build_select_list


def _confusion_matrix_sql(threshold: str) -> str:
    return f"""
       count(*) FILTER (y = 0 AND s < {threshold}) AS tn, count(*) FILTER (y = 0 AND s >= {threshold}) AS fp,
       count(*) FILTER (y = 1 AND s < {threshold}) AS fn, count(*) FILTER (y = 1 AND s >= {threshold}) AS tp,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


# These CTEs require a `scored` relation with columns run_id, split, y (label) and s (score).
METRIC_CTES = f"""
sorted AS (SELECT run_id, split, list(s ORDER BY s) AS xs, count(*) - 1 AS last FROM scored GROUP BY ALL),
quantiles AS (
    SELECT run_id, split, list_sort(list_distinct([
        xs[last * k // 10 + 1] + (xs[(last * k + 9) // 10 + 1] - xs[last * k // 10 + 1]) * (last * k % 10 / 10)
        FOR k IN range(11)])) AS qs
    FROM sorted),
cuts AS (
    SELECT run_id, split, CASE WHEN len(qs) < 3 THEN [k / 10 FOR k IN range(11)] ELSE qs END AS edges,
           [0e0] || edges[2:-2] || [1e0] AS stretched
    FROM quantiles),
deciles AS (
    SELECT run_id, split, CASE WHEN s < 1 THEN len([e FOR e IN stretched IF e <= s])::INT END AS decile,
           min(s) AS minprob, max(s) AS maxprob, avg(s) AS avgprob, count(*) AS n,
           count(*) FILTER (y = 1) AS n_bad, count(*) FILTER (y = 0) AS n_good, avg(y) AS bad_rate
    FROM scored JOIN cuts USING (run_id, split) GROUP BY 1, 2, 3),
gains AS (
    SELECT run_id, split, (row_number() OVER down)::INT AS row_no, * EXCLUDE (run_id, split),
           (sum(n) OVER down)::BIGINT AS cum_n_top, (sum(n_bad) OVER down)::BIGINT AS cum_bad_top,
           (sum(n_good) OVER down)::BIGINT AS cum_good_top,
           cum_bad_top / nullif(sum(n_bad) OVER whole, 0) AS share_cum_bad,
           cum_good_top / nullif(sum(n_good) OVER whole, 0) AS share_cum_good,
           abs(share_cum_bad - share_cum_good) AS ks_diff, cum_bad_top / cum_n_top AS "precision",
           share_cum_bad AS recall, "precision" / nullif(sum(n_bad) OVER whole / sum(n) OVER whole, 0) AS lift
    FROM deciles
    WINDOW whole AS (PARTITION BY run_id, split), down AS (PARTITION BY run_id, split ORDER BY decile DESC NULLS LAST)),
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           sum(y) OVER up / nullif(sum(y) OVER whole, 0)
               - sum(1 - y) OVER up / nullif(sum(1 - y) OVER whole, 0) AS gap,
           avg(y) OVER (PARTITION BY run_id, split ORDER BY s DESC) AS precision_here
    FROM scored WINDOW whole AS (PARTITION BY run_id, split), up AS (PARTITION BY run_id, split ORDER BY s)),
ranking AS (
    SELECT run_id, split, count(*) FILTER (y = 1) AS n_high, count(*) FILTER (y = 0) AS n_low,
           count(DISTINCT s) AS n_thresholds,
           (sum(y * mid_rank) - n_high * (n_high + 1) / 2) / nullif(n_high * n_low, 0) AS auc,
           2 * (auc - 0.5) AS gini, max(abs(gap)) AS ks,
           CASE WHEN n_low > 0 THEN avg(precision_here) FILTER (y = 1) END AS average_precision
    FROM ranked GROUP BY 1, 2),
decisions AS (SELECT run_id, split, {_confusion_matrix_sql("0.5")} FROM scored GROUP BY 1, 2),
summaries AS (
    SELECT run_id, split, n_high + n_low AS total_n, n_high AS total_bad, 100 * n_high / total_n AS bad_rate,
           accuracy, "precision", recall, f1, auc, ks, auc AS auc_prob, gini AS gini_prob,
           average_precision AS avgpr_prob, ks_deciles, tn, fp, fn, tp
    FROM ranking JOIN decisions USING (run_id, split)
    JOIN (SELECT run_id, split, max(ks_diff) AS ks_deciles FROM gains GROUP BY ALL) USING (run_id, split)),
reliability AS (
    SELECT run_id, split, len([k FOR k IN range(1, 10) IF s >= k / 10])::INT AS bin_no,
           avg(s) AS pred_mean, avg(y) AS obs_rate, count(*) AS bin_count
    FROM scored GROUP BY 1, 2, 3),
errors AS (
    SELECT * FROM (SELECT run_id, split, count(*) AS n, avg((s - y) ^ 2) AS brier FROM scored GROUP BY ALL)
    JOIN (SELECT run_id, split, sum(bin_count * abs(pred_mean - obs_rate)) / sum(bin_count) AS ece,
                 max(abs(pred_mean - obs_rate)) AS mce
          FROM reliability GROUP BY ALL) USING (run_id, split))"""

_METRICS_WITH_CLAUSE = f"""
WITH scored AS (
    SELECT run_id, split, y_true AS y, y_score AS s FROM model_scores WHERE y_true IS NOT NULL AND NOT isnan(y_score)),
{METRIC_CTES}"""

DECILE_EDGES = f"""{_METRICS_WITH_CLAUSE}
SELECT run_id, split, unnest(range(len(stretched)))::INT AS edge_no, unnest(stretched) AS edge FROM cuts"""

GAINS = f"{_METRICS_WITH_CLAUSE} SELECT * FROM gains"

METRICS_AT_THRESHOLD = f"""{_METRICS_WITH_CLAUSE}
SELECT run_id, split, n_rows - tn - fp - fn - tp AS n_dropped, decisions.* EXCLUDE (run_id, split)
FROM decisions JOIN (SELECT run_id, split, count(*) AS n_rows FROM model_scores GROUP BY ALL) USING (run_id, split)"""

METRICS_AT_EVERY_THRESHOLD = f"""{_METRICS_WITH_CLAUSE}
SELECT run_id, split, threshold_pct, {_confusion_matrix_sql("threshold_pct / 100")}
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scored) GROUP BY 1, 2, 3"""

AUC_AND_GINI = f"{_METRICS_WITH_CLAUSE} SELECT run_id, split, n_high, n_low, auc, gini FROM ranking"

AVERAGE_PRECISION = f"{_METRICS_WITH_CLAUSE} SELECT run_id, split, n_thresholds, average_precision FROM ranking"

KS_DISTANCE = f"{_METRICS_WITH_CLAUSE} SELECT run_id, split, ks FROM ranking"

SUMMARY = f"{_METRICS_WITH_CLAUSE} SELECT * FROM summaries"

NAMED_METRICS = f"""{_METRICS_WITH_CLAUSE}
SELECT run_id, split || '_' || measure AS metric_name, round_even(round(value * 1e9) / 1e6, 0) / 1000 AS metric_value
FROM (SELECT run_id, split, {build_select_list((f'"{name}"' for name in MEASURES), "{}::DOUBLE".format)} FROM summaries)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (run_id, split))))"""

RELIABILITY_UNIFORM_BINS = f"{_METRICS_WITH_CLAUSE} SELECT * FROM reliability"

RELIABILITY_QUANTILE_BINS = f"""{_METRICS_WITH_CLAUSE}
SELECT run_id, split, len([e FOR e IN edges[2:-2] IF e <= s])::INT AS bin_no,
       avg(s) AS pred_mean, avg(y) AS obs_rate, count(*) AS bin_count
FROM scored JOIN cuts USING (run_id, split) GROUP BY 1, 2, 3"""

CALIBRATION_ERRORS = f"{_METRICS_WITH_CLAUSE} SELECT * FROM errors"

SCORE_HISTOGRAM = """
SELECT run_id, split, bin_no, bin_no / 10 AS low_edge, (bin_no + 1) / 10 AS high_edge,
       count(*) FILTER (y_score >= bin_no / 10 AND (y_score < (bin_no + 1) / 10 OR bin_no = 9)) AS n
FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM model_scores WHERE NOT isnan(y_score)) GROUP BY 1, 2, 3"""
