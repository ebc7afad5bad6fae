WITH ${all_splits}, ${exam_cells},
training AS (SELECT 0 AS grp, * FROM cells WHERE id.split <> 'test'), ${column_statistics}
SELECT id.split, id.row_id, feature_no,
    if(category IS NULL, (coalesce(number, fill_number) - center) / spread, 1) AS value
FROM cells JOIN features USING (source_column)
WHERE category IS NULL OR category = coalesce(text, fill_text)
