WITH ${predicted_rows}, ${metrics}
SELECT session_id, run_id, model, n, precision AS test_precision, recall AS test_recall, f1 AS test_f1,
    (row_number() OVER (PARTITION BY session_id ORDER BY f1 DESC, model_order, run_id))::INT AS place,
    place = 1 AS is_best
FROM metrics JOIN model_runs ON grp = run_id WHERE flow = 'tuning'
