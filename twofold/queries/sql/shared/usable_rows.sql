-- Logged rows with a usable label, prediction and probability.
usable AS (
    FROM logged_scores WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1
)
