WITH checked AS (
    SELECT run_id, label,
        CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
             WHEN prediction IS NULL OR prediction NOT IN (0, 1) THEN 'bad_prediction'
             WHEN score IS NULL THEN 'no_score'
             WHEN isnan(score) OR score < 0 OR score > 1 THEN 'bad_score'
             ELSE 'usable' END AS verdict
    FROM logged_scores
)
SELECT run_id, count(flow) > 0 AS registered, count(verdict) AS n_rows,
    count(*) FILTER (verdict = 'bad_label') AS bad_label,
    count(*) FILTER (verdict = 'bad_prediction') AS bad_prediction,
    count(*) FILTER (verdict = 'no_score') AS no_score,
    count(*) FILTER (verdict = 'bad_score') AS bad_score,
    count(*) FILTER (verdict = 'usable') AS n_usable,
    (count(DISTINCT label) FILTER (verdict = 'usable'))::INT AS n_classes,
    CASE WHEN n_rows = 0 THEN 'no_rows' WHEN n_usable = 0 THEN 'no_usable_rows'
         WHEN n_classes = 1 THEN 'one_class' WHEN n_usable < n_rows THEN 'has_bad_rows'
         ELSE 'ok' END AS status
FROM model_runs FULL JOIN checked USING (run_id) GROUP BY run_id
