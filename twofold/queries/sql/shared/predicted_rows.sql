-- Logged rows with a usable label and prediction, per run.
scored AS (
    SELECT run_id AS grp, label, NULL::DOUBLE AS score, prediction
    FROM logged_scores WHERE label IN (0, 1) AND prediction IN (0, 1)
)
