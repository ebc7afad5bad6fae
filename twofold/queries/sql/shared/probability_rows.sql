-- Logged rows with a usable label and probability, per run.
scored AS (
    SELECT run_id AS grp, label, score, prediction
    FROM logged_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
)
