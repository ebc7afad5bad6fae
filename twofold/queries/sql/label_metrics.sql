WITH ${predicted_rows}, ${metrics}
SELECT grp AS run_id, n, accuracy, precision, recall, f1, balanced_acc, mcc, kappa FROM metrics
