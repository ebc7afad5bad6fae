WITH ${usable_rows}, scored AS (SELECT run_id AS grp, * FROM usable), ${metrics},
named AS (
    SELECT run_id, model, flow,
        unnest(['accuracy', 'precision', 'recall', 'f1', 'mcc', 'balanced_acc', 'roc_auc', 'brier',
                if(flow = 'tuning', 'pr_auc', 'avg_precision'), 'kappa', 'log_loss']) AS name,
        unnest([accuracy, precision, recall, f1, mcc, balanced_acc, roc_auc, brier,
                avg_precision, kappa, log_loss]) AS value
    FROM metrics JOIN model_runs ON grp = run_id
)
SELECT run_id, model, 'test_' || name AS metric, value FROM named
WHERE flow = 'baseline' OR flow = 'tuning' AND name NOT IN ('kappa', 'log_loss')
