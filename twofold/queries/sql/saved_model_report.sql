WITH exams AS (SELECT row_id AS id, * FROM exams_test WHERE trunc(target) IN (0, 1)), ${exam_cells},
models AS (FROM saved_models), ${model_answers},
scored AS (
    SELECT model_name AS grp, trunc(target) AS label, score, prediction FROM answers JOIN exams USING (id)
), ${metrics}
SELECT grp AS model_name, n, tn, fp, fn, tp, accuracy, precision, recall, f1, balanced_acc, mcc, kappa,
    roc_auc, avg_precision, brier, log_loss
FROM metrics
