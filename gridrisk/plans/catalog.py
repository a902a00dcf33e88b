"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from gridrisk.plans import ensemble, evaluation, fires, ingest, modelling, panel, splits, trials, tuning
from gridrisk.streaming import jobs as streaming

JOBS = {
    "threshold_predictions": evaluation.threshold_predictions,
    "confusion_matrix": evaluation.confusion_matrix,
    "binary_metrics": evaluation.binary_metrics,
    "classification_report": evaluation.classification_report,
    "roc_curve": evaluation.roc_curve,
    "roc_auc": evaluation.roc_auc,
    "pr_curve_auc": evaluation.pr_curve_auc,
    "operating_points": evaluation.operating_points,
    "compare_models": evaluation.compare_models,
    "target_rate_thresholds": evaluation.target_rate_thresholds,
    "probability_metrics": evaluation.probability_metrics,
    "errors_by_cell": evaluation.errors_by_cell,
    "daily_outcomes": evaluation.daily_outcomes,
    "evaluation_report": evaluation.evaluation_report,
    "majority_vote": evaluation.majority_vote,
    "base_score_matrix": evaluation.base_score_matrix,
    "stored_score_drift": evaluation.stored_score_drift,
    "clean_fire_records": fires.clean_fire_records,
    "snap_fire_records": fires.snap_fire_records,
    "active_cells": fires.active_cells,
    "fires_near_cells": fires.fires_near_cells,
    "fire_null_profile": fires.fire_null_profile,
    "fuel_by_fire_type": fires.fuel_by_fire_type,
    "fire_type_by_year": fires.fire_type_by_year,
    "fires_per_year": fires.fires_per_year,
    "fires_per_day": fires.fires_per_day,
    "monthly_fire_seasonality": fires.monthly_fire_seasonality,
    "cause_shares": fires.cause_shares,
    "yearly_cause_share": fires.yearly_cause_share,
    "daily_fire_count_histogram": fires.daily_fire_count_histogram,
    "same_day_fire_distances": fires.same_day_fire_distances,
    "fire_distance_summary": fires.fire_distance_summary,
    "fuel_type_legend": fires.fuel_type_legend,
    "ingest_weather_daily": ingest.ingest_weather_daily,
    "max_over_levels": ingest.max_over_levels,
    "ingest_index_daily": ingest.ingest_index_daily,
    "index_file_catalog": ingest.index_file_catalog,
    "merge_weather_and_indices": ingest.merge_weather_and_indices,
    "vegetation_codes": ingest.vegetation_codes,
    "approx_weather_quantiles": ingest.approx_weather_quantiles,
    "build_cell_day_panel": panel.build_cell_day_panel,
    "history_features": panel.history_features,
    "next_day_label": panel.next_day_label,
    "calendar_features": panel.calendar_features,
    "negative_candidates": panel.negative_candidates,
    "training_sample": panel.training_sample,
    "class_balance": panel.class_balance,
    "describe_panel_columns": panel.describe_panel_columns,
    "panel_iqr_outliers": panel.panel_iqr_outliers,
    "panel_gaps": panel.panel_gaps,
    "nearest_fire_cells": panel.nearest_fire_cells,
    "temporal_holdout_split": splits.temporal_holdout_split,
    "stratified_test_split": splits.stratified_test_split,
    "temporal_three_way_split": splits.temporal_three_way_split,
    "per_class_chronological_split": splits.per_class_chronological_split,
    "chronological_split": splits.chronological_split,
    "random_split": splits.random_split,
    "balanced_class_sample": splits.balanced_class_sample,
    "stratified_folds": splits.stratified_folds,
    "class_weights": splits.class_weights,
    "seeded_shuffle": splits.seeded_shuffle,
    "best_trials": trials.best_trials,
    "trial_parameters": trials.trial_parameters,
    "trial_learning_curves": trials.trial_learning_curves,
    "failed_trial_summary": trials.failed_trial_summary,
    "one_hot_vegetation_type": modelling.one_hot_vegetation_type,
    "feature_vectors": modelling.feature_vectors,
    "anova_top_features": modelling.anova_top_features,
    "pca_explained_variance": modelling.pca_explained_variance,
    "random_forest_scores": modelling.random_forest_scores,
    "feature_importance": modelling.feature_importance,
    "gradient_boosting_scores": modelling.gradient_boosting_scores,
    "rbf_svm_labels": modelling.rbf_svm_labels,
    "adaboost_labels": modelling.adaboost_labels,
    "neural_network_scores": modelling.neural_network_scores,
    "train_evaluate_forest": tuning.train_evaluate_forest,
    "stacked_ensemble_scores": tuning.stacked_ensemble_scores,
    "tree_stack_scores": tuning.tree_stack_scores,
    "svm_stack_labels": tuning.svm_stack_labels,
    "stacked_with_features": tuning.stacked_with_features,
    "grid_search_cv": tuning.grid_search_cv,
    "boosting_cv_early_stop": tuning.boosting_cv_early_stop,
    "budgeted_search": tuning.budgeted_search,
    "train_fire_stack": ensemble.train_fire_stack,
    "score_new_days": ensemble.score_new_days,
    "season_backtest": ensemble.season_backtest,
    "stack_cv_macro_f1": ensemble.stack_cv_macro_f1,
    "tree_stack_grid_search": ensemble.tree_stack_grid_search,
    "outcome_weather_profile": evaluation.outcome_weather_profile,
    "panel_csv_exchange": panel.panel_csv_exchange,
    "stream_weather_daily_max": streaming.stream_weather_daily_max,
    "stream_fire_counts": streaming.stream_fire_counts,
}
