-- Held-out rows per run, candidate and fold, ranked by score or else by margin.
scored AS (
    SELECT {run_id: run_id, candidate: candidate, fold: fold} AS grp, label, prediction,
        if(isfinite(coalesce(score, margin)), coalesce(score, margin), NULL) AS score
    FROM logged_cv_scores WHERE label IN (0, 1) AND prediction IN (0, 1)
),
run_folds AS (SELECT grp.run_id AS run_id, count(DISTINCT grp.fold) AS folds FROM scored GROUP BY 1)
