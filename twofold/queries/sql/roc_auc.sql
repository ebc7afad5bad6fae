WITH ${probability_rows}, ${metrics}
SELECT grp AS run_id, n_positive, n_negative, n_thresholds, roc_auc FROM metrics
