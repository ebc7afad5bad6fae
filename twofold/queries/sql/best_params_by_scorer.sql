WITH ${fold_rows}, ${metrics},
fold_scores AS (
    SELECT grp.run_id AS run_id, grp.candidate AS candidate,
        unnest(['accuracy', 'precision', 'recall', 'f1', 'matthews_corrcoef', 'balanced_accuracy',
                'roc_auc', 'average_precision']) AS scorer,
        unnest([accuracy, precision, recall, f1, mcc, balanced_acc, roc_auc, avg_precision]) AS value
    FROM metrics
),
competitors AS (
    SELECT run_id, scorer, candidate, avg(value) AS mean_score
    FROM fold_scores JOIN run_folds USING (run_id)
    GROUP BY run_id, scorer, candidate, folds HAVING count(value) = folds
)
SELECT run_id, scorer, candidate, if(candidate >= 0, grid[candidate + 1], NULL) AS params, mean_score
FROM competitors LEFT JOIN model_runs USING (run_id)
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, scorer ORDER BY round(mean_score, 9) DESC, candidate)
