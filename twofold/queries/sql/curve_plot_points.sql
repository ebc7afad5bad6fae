WITH ${probability_rows}, ${metrics},
steps AS (SELECT grp, n, unnest(range(101))::INT AS step FROM counts WHERE n_positive * n_negative > 0),
ranked AS (SELECT grp, score, row_number() OVER (PARTITION BY grp ORDER BY score DESC) AS place FROM scored)
SELECT s.grp AS run_id, step, n, r.score AS threshold, neg_reached / neg_all AS fpr,
    pos_reached / pos_all AS tpr, pos_reached / (pos_reached + neg_reached) AS precision
FROM steps s
JOIN ranked r ON r.grp = s.grp AND r.place = greatest(1, (step * n + 99) // 100)
JOIN thresholds t ON t.grp = r.grp AND t.score = r.score
