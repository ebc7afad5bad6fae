WITH ${all_splits}, ${exam_cells},
training AS (SELECT 0 AS grp, * FROM cells WHERE id.split <> 'test'), ${column_statistics}
SELECT * FROM features
