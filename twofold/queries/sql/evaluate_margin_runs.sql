WITH unscored AS (
    SELECT run_id, min(margin) FILTER (isfinite(margin)) AS lowest,
        max(margin) FILTER (isfinite(margin)) AS highest
    FROM logged_scores GROUP BY run_id HAVING count(score) = 0
),
scored AS (
    SELECT {run_id: run_id, basis: if(lowest IS NULL, 'zeros', 'margin')} AS grp, label, prediction,
        if(lowest IS NULL, 0, (margin - lowest) / (highest - lowest + 1e-8)) AS score
    FROM logged_scores JOIN unscored USING (run_id)
    WHERE label IN (0, 1) AND (lowest IS NULL OR isfinite(margin))
), ${metrics}
SELECT grp.run_id, grp.basis, n, roc_auc, avg_precision, brier, log_loss FROM metrics
