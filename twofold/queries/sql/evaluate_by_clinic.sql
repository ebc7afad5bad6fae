WITH ${usable_rows},
scored AS (
    SELECT {run_id: run_id, clinic: clinic} AS grp, label, score, prediction
    FROM usable LEFT JOIN exams_test USING (row_id)
), ${metrics}
SELECT grp.run_id, grp.clinic, n, n_positive, precision, recall, f1, roc_auc, brier FROM metrics
