WITH ${all_splits},
members(name, split) AS (
    VALUES ('train', 'train'), ('val', 'val'), ('test', 'test'), ('train_val', 'train'), ('train_val', 'val')
),
layouts AS (
    SELECT 'train' AS split, * FROM (DESCRIBE exams_train)
    UNION ALL SELECT 'val', * FROM (DESCRIBE exams_val)
    UNION ALL SELECT 'test', * FROM (DESCRIBE exams_test)
),
widths AS (
    SELECT name, count(DISTINCT column_name)::INT AS n_features,
        (count(DISTINCT column_name) FILTER (column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')))::INT AS n_numeric
    FROM members JOIN layouts USING (split) WHERE column_name NOT IN ('row_id', 'target') GROUP BY name
)
SELECT name AS split, count(row_id) AS n_rows, n_features, n_numeric,
    n_features - n_numeric AS n_categorical,
    count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
    count(row_id) - count(label) AS n_bad_label
FROM members JOIN widths USING (name) LEFT JOIN splits USING (split)
GROUP BY name, n_features, n_numeric
