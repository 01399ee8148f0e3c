"""Every batch job of the recipe by name, for the command line."""

from __future__ import annotations

from . import approx, clean, ensemble, features, matrix, modeling, repair, target

JOBS = {
    "load_training_extract": clean.load_training_extract,
    "load_scoring_extract": clean.load_scoring_extract,
    "load_csv_extracts": clean.load_csv_extracts,
    "merge_training_corrections": clean.merge_training_corrections,
    "combine_train_and_score": clean.combine_train_and_score,
    "training_row_quality_report": clean.training_row_quality_report,
    "dataset_shape": clean.dataset_shape,
    "fat_label_audit": clean.fat_label_audit,
    "outlet_attribute_conflicts": clean.outlet_attribute_conflicts,
    "rows_missing_item_weight": clean.rows_missing_item_weight,
    "outlet_weekly_sales": clean.outlet_weekly_sales,
    "item_mean_weight": repair.item_mean_weight,
    "item_weight_imputation": repair.item_weight_imputation,
    "visibility_imputation": repair.visibility_imputation,
    "outlet_size_mode_by_type": repair.outlet_size_mode_by_type,
    "outlet_size_imputation": repair.outlet_size_imputation,
    "median_fill_numeric": repair.median_fill_numeric,
    "fat_label_recode": features.fat_label_recode,
    "item_category_and_outlet_age": features.item_category_and_outlet_age,
    "price_band": features.price_band,
    "price_log_and_per_weight": features.price_log_and_per_weight,
    "cross_key_labels": features.cross_key_labels,
    "outlet_visibility_features": features.outlet_visibility_features,
    "outlet_price_profile": features.outlet_price_profile,
    "category_price_ratio": features.category_price_ratio,
    "item_outlet_spread": features.item_outlet_spread,
    "frequency_counts": features.frequency_counts,
    "price_percentile_in_outlet": features.price_percentile_in_outlet,
    "price_percentile_in_category": features.price_percentile_in_category,
    "label_codes": features.label_codes,
    "interaction_products": features.interaction_products,
    "standardize_features": features.standardize_features,
    "global_mean_sales": target.global_mean_sales,
    "outlet_sales_stats": target.outlet_sales_stats,
    "item_sales_stats": target.item_sales_stats,
    "target_stats_features": target.target_stats_features,
    "assign_folds": target.assign_folds_job,
    "smoothed_key_means": target.smoothed_key_means,
    "oof_target_encoding": target.oof_target_encoding,
    "scoring_target_encoding": target.scoring_target_encoding,
    "cross_target_encoding": target.cross_target_encoding,
    "encoding_coverage_report": target.encoding_coverage_report,
    "unseen_item_report": target.unseen_item_report,
    "category_outlet_type_forecast": target.category_outlet_type_forecast,
    "oof_rmse_by_model": ensemble.oof_rmse_by_model,
    "blend_weights": ensemble.blend_weights,
    "weighted_blend": ensemble.weighted_blend,
    "ridge_stack": ensemble.ridge_stack,
    "label_quantile_cap": ensemble.label_quantile_cap,
    "final_forecast_file": ensemble.final_forecast_file,
    "prediction_summary": ensemble.prediction_summary,
    "outlet_sales_outlook": ensemble.outlet_sales_outlook,
    "stack_coverage_check": ensemble.stack_coverage_check,
    "cross_fit_stack": ensemble.cross_fit_stack,
    "forecast_error_by_segment": ensemble.forecast_error_by_segment,
    "approx_price_percentile_in_category": approx.approx_price_percentile_in_category,
    "approx_outlet_sales_median": approx.approx_outlet_sales_median,
    "approx_item_outlet_spread": approx.approx_item_outlet_spread,
    "approx_label_quantile": approx.approx_label_quantile,
    "build_feature_matrix": matrix.build_feature_matrix,
    "feature_matrix_profile": matrix.feature_matrix_profile,
    "cross_fit_model": modeling.cross_fit_model,
    "multi_seed_cross_fit": modeling.multi_seed_cross_fit,
    "early_stopped_boosting": modeling.early_stopped_boosting,
    "gbt_tuned_model": modeling.gbt_tuned_model,
    "gbt_subsampled_model": modeling.gbt_subsampled_model,
    "gbt_binned_model": modeling.gbt_binned_model,
    "random_forest_model": modeling.random_forest_model,
    "neural_regressor_model": modeling.neural_regressor_model,
    "tune_boosted_trees": modeling.tune_boosted_trees,
    "predict_sales": modeling.predict_sales,
}
