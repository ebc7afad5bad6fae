WITH ${fold_rows}, ${metrics}
SELECT grp.run_id, grp.candidate, grp.fold, n, accuracy, precision, recall, f1, balanced_acc, mcc, roc_auc
FROM metrics
