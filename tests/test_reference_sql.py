"""Queries checked row for row against their reference SQL, run by DuckDB over
the same tables (the small scale and the table set with nulls, repeats and
repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from vulnframe.plans import advisories, features, scores

CASES = {
    "classify_records": (advisories.classify_records, advisories.CLASSIFIED_RECORDS_SQL),
    "status_cube": (advisories.status_cube, advisories.STATUS_CUBE_SQL),
    "segment_label_rate": (advisories.segment_label_rate, advisories.SEGMENT_LABEL_RATE_SQL),
    "kev_list_clean": (advisories.kev_list_clean, advisories.KEV_LIST_CLEAN_SQL),
    "listed_records": (advisories.listed_records, advisories.LISTED_RECORDS_SQL),
    "unlisted_kev_entries": (advisories.unlisted_kev_entries, advisories.UNLISTED_KEV_ENTRIES_SQL),
    "confusion_metrics": (scores.confusion_metrics, scores.CONFUSION_METRICS_SQL),
    "error_rates": (scores.error_rates, scores.ERROR_RATES_SQL),
    "roc_auc": (scores.roc_auc, scores.ROC_AUC_SQL),
    "soft_vote": (scores.soft_vote, scores.SOFT_VOTE_SQL),
    "top_cwe_tokens": (features.top_cwe_tokens, features.TOP_CWE_TOKENS_SQL),
    "status_by_year": (advisories.status_by_year, advisories.STATUS_BY_YEAR_SQL),
    "calibration_bins": (scores.calibration_bins, scores.CALIBRATION_BINS_SQL),
    "model_ranking": (scores.model_ranking, scores.MODEL_RANKING_SQL),
    "score_median_by_year": (features.score_median_by_year, features.SCORE_MEDIAN_BY_YEAR_SQL),
    "vendor_popularity": (features.vendor_popularity, features.VENDOR_POPULARITY_SQL),
    "fairness_gap": (scores.fairness_gap, scores.FAIRNESS_GAP_SQL),
    "ensemble_vs_best": (scores.ensemble_vs_best, scores.ENSEMBLE_VS_BEST_SQL),
    "top_features": (scores.top_features, scores.TOP_FEATURES_SQL),
    "mean_importance_across_models": (scores.mean_importance_across_models, scores.MEAN_IMPORTANCE_ACROSS_MODELS_SQL),
    "tuning_leaderboard": (scores.tuning_leaderboard, scores.TUNING_LEADERBOARD_SQL),
    "rate_by_dimension": (features.rate_by_dimension, features.RATE_BY_DIMENSION_SQL),
    "top_values": (features.top_values, features.TOP_VALUES_SQL),
    "vendor_coverage": (features.vendor_coverage, features.VENDOR_COVERAGE_SQL),
    "diversity_completeness": (features.diversity_completeness, features.DIVERSITY_COMPLETENESS_SQL),
    "distinct_counts": (features.distinct_counts, features.DISTINCT_COUNTS_SQL),
    "dataset_summary": (features.dataset_summary, features.DATASET_SUMMARY_SQL),
    "ordinal_cvss_scores": (features.ordinal_cvss_scores, features.ORDINAL_CVSS_SCORES_SQL),
    "product_popularity": (features.product_popularity, features.PRODUCT_POPULARITY_SQL),
    "score_histogram": (features.score_histogram, features.SCORE_HISTOGRAM_SQL),
    "impute_median_score": (features.impute_median_score, features.IMPUTE_MEDIAN_SCORE_SQL),
    "contingency_by_label": (features.contingency_by_label, features.CONTINGENCY_BY_LABEL_SQL),
    "status_by_year_wide": (advisories.status_by_year_wide, advisories.STATUS_BY_YEAR_WIDE_SQL),
    "feature_categories": (scores.feature_categories, scores.FEATURE_CATEGORIES_SQL),
    "days_since_published": (features.days_since_published, features.DAYS_SINCE_PUBLISHED_SQL),
    "standardize_numeric": (features.standardize_numeric, features.STANDARDIZE_NUMERIC_SQL),
    "onehot_long": (features.onehot_long, features.ONEHOT_LONG_SQL),
    "segment_tag": (advisories.segment_tag, advisories.SEGMENT_TAG_SQL),
    "fired_rules": (advisories.fired_rules, advisories.FIRED_RULES_SQL),
    "importance_compare": (scores.importance_compare, scores.IMPORTANCE_COMPARE_SQL),
    "default_vs_tuned": (scores.default_vs_tuned, scores.DEFAULT_VS_TUNED_SQL),
    "multihot_top_cwe": (features.multihot_top_cwe, features.MULTIHOT_TOP_CWE_SQL),
    "importance_category_rollup": (scores.importance_category_rollup, scores.IMPORTANCE_CATEGORY_ROLLUP_SQL),
    "favoured_features": (scores.favoured_features, scores.FAVOURED_FEATURES_SQL),
    "importance_unique_top50": (scores.importance_unique_top50, scores.IMPORTANCE_UNIQUE_TOP50_SQL),
    "ensemble_importance": (scores.ensemble_importance, scores.ENSEMBLE_IMPORTANCE_SQL),
    "composite_importance": (scores.composite_importance, scores.COMPOSITE_IMPORTANCE_SQL),
    "importance_fallback": (scores.importance_fallback, scores.IMPORTANCE_FALLBACK_SQL),
    "tuning_resume_plan": (scores.tuning_resume_plan, scores.TUNING_RESUME_PLAN_SQL),
    "normalize_flat_records": (advisories.normalize_flat_records, advisories.NORMALIZE_FLAT_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, duck, name):
    query, sql = CASES[name]
    got = query(spark, data_dir)
    want = duck.execute(sql).df()
    assert sorted(want.columns) == sorted(got.columns)
    assert_same_rows(got, want)
