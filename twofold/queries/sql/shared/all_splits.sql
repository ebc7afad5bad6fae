-- The three splits in one table, with each row's label where it has one.
splits AS (
    SELECT *, CASE trunc(target) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label
    FROM (
        SELECT 'train' AS split, * FROM exams_train
        UNION ALL BY NAME SELECT 'val' AS split, * FROM exams_val
        UNION ALL BY NAME SELECT 'test' AS split, * FROM exams_test
    )
),
exams AS (SELECT {split: split, row_id: row_id} AS id, * FROM splits)
