WITH ${predicted_rows},
classes AS (
    SELECT grp AS run_id, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM scored JOIN (SELECT DISTINCT grp, unnest([label, prediction]) AS class FROM scored) USING (grp)
    GROUP BY grp, class
)
SELECT * FROM classes
UNION ALL
SELECT grp, 'accuracy', NULL, NULL, avg((label = prediction)::INT), count(*) FROM scored GROUP BY grp
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
