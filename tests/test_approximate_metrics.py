"""Tests for the error bounds of sketch-based metrics on large and tiny groups and on tied or clustered scores."""

import numpy as np
import pytest

from staycast.queries import metrics
from tests.support import override_tables


@pytest.fixture(scope="module")
def scores(spark):
    labels_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "int(rand(1) < 0.2) AS y_true"
    )
    return labels_df.selectExpr(
        """CASE WHEN id < 9 THEN 'tiny' WHEN id < 90 AND y_true = 0 THEN 'one class'
                ELSE array('spread', 'crowded', 'tied')[int(id % 3)] END AS run_id""",
        "'test' AS split",
        "y_true",
        "(rand(2) + 0.4 * y_true) / 1.4 AS raw",
        """CASE run_id WHEN 'crowded' THEN 0.5 + raw * 1e-9 WHEN 'tied' THEN rint(raw * 3) / 3
                       ELSE raw END AS y_score""",
    )


@pytest.fixture(scope="module")
def scores_dir(scores, tiny_tables_dir, tmp_path_factory):
    return override_tables(
        tiny_tables_dir, tmp_path_factory.mktemp("scores"), model_scores=scores
    )


def test_approx_auc_and_ks_are_close_to_exact_values(spark, scores_dir):
    exact_df = metrics.roc_auc_gini(spark, scores_dir).join(
        metrics.ks_statistic(spark, scores_dir), list(metrics.GROUP_KEYS)
    )
    estimates = {
        row.run_id: row[2:]
        for row in metrics.approx_ranking_metrics(spark, scores_dir).collect()
    }
    assert len(estimates) == 5
    for row in exact_df.collect():
        assert estimates[row.run_id] == pytest.approx(
            (row.n_high, row.n_low, row.auc, row.ks), abs=0.0025
        )


def test_approx_deciles_have_bounded_rank_error_and_exact_counts(
    spark, scores, scores_dir
):
    groups = dict(list(scores.toPandas().groupby("run_id")))
    deciles = metrics.approx_score_deciles(spark, scores_dir).collect()
    assert len(deciles) == 9 * len(groups)
    for decile in deciles:
        values = groups[decile.run_id].y_score.to_numpy()
        labels = groups[decile.run_id].y_true.to_numpy()
        assert decile.edge in values
        assert (
            np.sum(values < decile.edge) <= (decile.cut_no / 10 + 0.001) * decile.n + 1
        )
        assert (
            np.sum(values <= decile.edge) >= (decile.cut_no / 10 - 0.001) * decile.n - 1
        )
        top_mask = values >= decile.edge
        assert (decile.n, decile.n_top, decile.n_top_high) == (
            len(values),
            top_mask.sum(),
            labels[top_mask].sum(),
        )
