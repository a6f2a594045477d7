"""Test each SQL-expressible query against its DuckDB reference query on the same tables."""

import pytest

from staycast.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    metadata,
    metadata_sql,
    metrics,
    metrics_sql,
    predictions,
    predictions_sql,
    registry,
    registry_sql,
    resampling,
    resampling_sql,
    stored_models,
    stored_models_sql,
)
from tests.support import assert_matches_sql

QUERIES_AND_SQL = {
    cleaning.prepare_listings: cleaning_sql.PREPARED_LISTINGS,
    cleaning.null_profile: cleaning_sql.NULL_FRACTIONS,
    cleaning.cleaning_row_counts: cleaning_sql.ROWS_REMOVED_PER_CITY,
    cleaning.imputation_values: cleaning_sql.FILL_VALUES,
    cleaning.impute_numeric_gaps: cleaning_sql.IMPUTED_NUMERIC_VALUES,
    cleaning.impute_text_modes: cleaning_sql.IMPUTED_TEXT_VALUES,
    cleaning.fill_listing_defaults: cleaning_sql.ROW_DEFAULTS,
    cleaning.strip_listing_markup: cleaning_sql.NORMALIZED_TEXTS,
    cleaning.verification_flags: cleaning_sql.VERIFICATION_FLAGS,
    cleaning.tokenize_amenities: cleaning_sql.AMENITY_TOKENS,
    cleaning.amenity_vocabulary: cleaning_sql.AMENITY_VOCABULARY,
    cleaning.convert_prices: cleaning_sql.USD_PRICES,
    cleaning.first_listing_per_id: cleaning_sql.FIRST_SCRAPES,
    metadata.category_dictionary: metadata_sql.CATEGORY_DICTIONARY,
    metadata.schema_document: metadata_sql.PREPARED_COLUMNS,
    features.encode_features: features_sql.ENCODED_FEATURES,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.scaler_statistics: features_sql.SCALER_STATISTICS,
    features.one_hot_categories: features_sql.CATEGORY_ENCODING_SUMMARY,
    features.feature_target_alignment: features_sql.UNMATCHED_LISTINGS,
    features.align_features: features_sql.ALIGNED_FEATURES,
    features.target_correlation: features_sql.TARGET_CORRELATIONS,
    features.information_gain: features_sql.BINNED_MUTUAL_INFORMATION,
    resampling.class_weights: resampling_sql.BALANCED_CLASS_WEIGHTS,
    registry.promote_challenger: registry_sql.PROMOTION_DECISIONS,
    registry.register_model_version: registry_sql.REGISTRY_WITH_LATEST_RUNS,
    registry.latest_version_per_run: registry_sql.LATEST_VERSION_PER_RUN,
    metrics.score_quantile_edges: metrics_sql.DECILE_EDGES,
    metrics.gains_table: metrics_sql.GAINS,
    metrics.threshold_metrics: metrics_sql.METRICS_AT_THRESHOLD,
    metrics.threshold_sweep: metrics_sql.METRICS_AT_EVERY_THRESHOLD,
    metrics.roc_auc_gini: metrics_sql.AUC_AND_GINI,
    metrics.average_precision: metrics_sql.AVERAGE_PRECISION,
    metrics.ks_statistic: metrics_sql.KS_DISTANCE,
    metrics.performance_summary: metrics_sql.SUMMARY,
    metrics.log_run_metrics: metrics_sql.NAMED_METRICS,
    metrics.calibration_uniform: metrics_sql.RELIABILITY_UNIFORM_BINS,
    metrics.calibration_quantile: metrics_sql.RELIABILITY_QUANTILE_BINS,
    metrics.calibration_errors: metrics_sql.CALIBRATION_ERRORS,
    metrics.score_histogram: metrics_sql.SCORE_HISTOGRAM,
    stored_models.evaluation_report: stored_models_sql.CHAMPION_EVALUATION,
    stored_models.compare_stored_models: stored_models_sql.CHAMPION_CHALLENGER_COMPARISON,
    stored_models.forest_importance: stored_models_sql.TOP_FEATURE_IMPORTANCES,
    predictions.batch_predict: predictions_sql.TEST_PREDICTIONS,
    predictions.listing_map_points: predictions_sql.MAP_POINTS,
    predictions.predict_by_id: predictions_sql.LOOKUP_PREDICTIONS,
    predictions.predict_records: predictions_sql.RECORD_PREDICTIONS,
    predictions.validate_records: predictions_sql.FAILED_FIELDS,
    predictions.rule_violation_counts: predictions_sql.VIOLATION_COUNTS,
    predictions.predict_validated_records: predictions_sql.VALID_LISTING_PREDICTIONS,
    predictions.recommend_prices: predictions_sql.PRICE_ADVICE,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables_dir, query):
    assert_matches_sql(query(spark, tables_dir), QUERIES_AND_SQL[query], tables_dir)
