SELECT run_id, row_id, margin,
    (margin - min(margin) OVER run) / (max(margin) OVER run - min(margin) OVER run + 1e-8) AS normalized
FROM logged_scores WHERE score IS NULL AND isfinite(margin)
WINDOW run AS (PARTITION BY run_id)
