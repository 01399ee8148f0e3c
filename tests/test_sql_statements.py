"""Each job with a SQL statement of its result gives the same rows as DuckDB
running that statement over the same parquet tables."""

import pytest

from shelfcast.plans import clean, ensemble, features, repair, target

from .conftest import data_dir
from .helpers import assert_frames_match, duck

CASES = [
    ("load_training_extract", clean.load_training_extract, clean.LOAD_TRAINING_EXTRACT_SQL),
    ("load_scoring_extract", clean.load_scoring_extract, clean.LOAD_SCORING_EXTRACT_SQL),
    ("merge_training_corrections", clean.merge_training_corrections,
     clean.MERGE_TRAINING_CORRECTIONS_SQL),
    ("combine_train_and_score", clean.combine_train_and_score,
     clean.COMBINE_TRAIN_AND_SCORE_SQL),
    ("training_row_quality_report", clean.training_row_quality_report,
     clean.TRAINING_ROW_QUALITY_REPORT_SQL),
    ("dataset_shape", clean.dataset_shape, clean.DATASET_SHAPE_SQL),
    ("fat_label_audit", clean.fat_label_audit, clean.FAT_LABEL_AUDIT_SQL),
    ("outlet_attribute_conflicts", clean.outlet_attribute_conflicts,
     clean.OUTLET_ATTRIBUTE_CONFLICTS_SQL),
    ("rows_missing_item_weight", clean.rows_missing_item_weight,
     clean.ROWS_MISSING_ITEM_WEIGHT_SQL),
    ("outlet_weekly_sales", clean.outlet_weekly_sales, clean.OUTLET_WEEKLY_SALES_SQL),
    ("item_mean_weight", repair.item_mean_weight, repair.ITEM_MEAN_WEIGHT_SQL),
    ("item_weight_imputation", repair.item_weight_imputation,
     repair.ITEM_WEIGHT_IMPUTATION_SQL),
    ("visibility_imputation", repair.visibility_imputation, repair.VISIBILITY_IMPUTATION_SQL),
    ("outlet_size_mode_by_type", repair.outlet_size_mode_by_type,
     repair.OUTLET_SIZE_MODE_BY_TYPE_SQL),
    ("outlet_size_imputation", repair.outlet_size_imputation,
     repair.OUTLET_SIZE_IMPUTATION_SQL),
    ("median_fill_numeric", repair.median_fill_numeric, repair.MEDIAN_FILL_NUMERIC_SQL),
    ("fat_label_recode", features.fat_label_recode, features.FAT_LABEL_RECODE_SQL),
    ("item_category_and_outlet_age", features.item_category_and_outlet_age,
     features.ITEM_CATEGORY_AND_OUTLET_AGE_SQL),
    ("price_band", features.price_band, features.PRICE_BAND_SQL),
    ("price_log_and_per_weight", features.price_log_and_per_weight,
     features.PRICE_LOG_AND_PER_WEIGHT_SQL),
    ("cross_key_labels", features.cross_key_labels, features.CROSS_KEY_LABELS_SQL),
    ("outlet_visibility_features", features.outlet_visibility_features,
     features.OUTLET_VISIBILITY_FEATURES_SQL),
    ("outlet_price_profile", features.outlet_price_profile, features.OUTLET_PRICE_PROFILE_SQL),
    ("category_price_ratio", features.category_price_ratio, features.CATEGORY_PRICE_RATIO_SQL),
    ("item_outlet_spread", features.item_outlet_spread, features.ITEM_OUTLET_SPREAD_SQL),
    ("frequency_counts", features.frequency_counts, features.FREQUENCY_COUNTS_SQL),
    ("price_percentile_in_outlet", features.price_percentile_in_outlet,
     features.PRICE_PERCENTILE_IN_OUTLET_SQL),
    ("price_percentile_in_category", features.price_percentile_in_category,
     features.PRICE_PERCENTILE_IN_CATEGORY_SQL),
    ("label_codes", features.label_codes, features.LABEL_CODES_SQL),
    ("interaction_products", features.interaction_products,
     features.INTERACTION_PRODUCTS_SQL),
    ("standardize_features", features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    ("global_mean_sales", target.global_mean_sales, target.GLOBAL_MEAN_SALES_SQL),
    ("outlet_sales_stats", target.outlet_sales_stats, target.OUTLET_SALES_STATS_SQL),
    ("item_sales_stats", target.item_sales_stats, target.ITEM_SALES_STATS_SQL),
    ("target_stats_features", target.target_stats_features, target.TARGET_STATS_FEATURES_SQL),
    ("assign_folds", target.assign_folds_job, target.ASSIGN_FOLDS_SQL),
    ("smoothed_key_means", target.smoothed_key_means, target.SMOOTHED_KEY_MEANS_SQL),
    ("oof_target_encoding", target.oof_target_encoding, target.OOF_TARGET_ENCODING_SQL),
    ("scoring_target_encoding", target.scoring_target_encoding,
     target.SCORING_TARGET_ENCODING_SQL),
    ("cross_target_encoding", target.cross_target_encoding, target.CROSS_TARGET_ENCODING_SQL),
    ("encoding_coverage_report", target.encoding_coverage_report,
     target.ENCODING_COVERAGE_REPORT_SQL),
    ("unseen_item_report", target.unseen_item_report, target.UNSEEN_ITEM_REPORT_SQL),
    ("category_outlet_type_forecast", target.category_outlet_type_forecast,
     target.CATEGORY_OUTLET_TYPE_FORECAST_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, dataset, name, job, sql):
    d = data_dir(dataset)
    got = job(spark, d).toPandas()
    want = duck(sql, d)
    assert_frames_match(got, want)


ENSEMBLE_CASES = [
    ("oof_rmse_by_model", ensemble.oof_rmse_by_model, ensemble.OOF_RMSE_BY_MODEL_SQL),
    ("label_quantile_cap", ensemble.label_quantile_cap, ensemble.LABEL_QUANTILE_CAP_SQL),
    ("stack_coverage_check", ensemble.stack_coverage_check, ensemble.STACK_COVERAGE_CHECK_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", ENSEMBLE_CASES, ids=[c[0] for c in ENSEMBLE_CASES])
def test_ensemble_job_matches_sql(spark, dataset, name, job, sql):
    d = data_dir(dataset)
    assert_frames_match(job(spark, d).toPandas(), duck(sql, d))
