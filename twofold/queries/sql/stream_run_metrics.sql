WITH ${predicted_rows}, ${metrics}
SELECT session_id, run_id, model, tn, fp, fn, tp, accuracy, f1,
    (row_number() OVER (PARTITION BY session_id ORDER BY f1 DESC, model_order, run_id))::INT AS place
FROM metrics JOIN model_runs ON grp = run_id
