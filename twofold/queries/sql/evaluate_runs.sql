WITH ${usable_rows}, scored AS (SELECT run_id AS grp, * FROM usable), ${metrics}
SELECT grp AS run_id, n, accuracy, precision, recall, f1, balanced_acc, mcc, kappa,
    roc_auc, avg_precision, brier, log_loss
FROM metrics
