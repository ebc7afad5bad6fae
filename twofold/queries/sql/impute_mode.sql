WITH ${all_splits}, ${exam_cells},
training AS (SELECT 0 AS grp, * FROM cells WHERE id.split = 'train'), ${column_statistics}
SELECT * FROM (
    SELECT id.split, id.row_id, source_column,
        if(fill_text IS NULL, NULL, coalesce(text, fill_text)) AS value
    FROM cells LEFT JOIN modes USING (source_column) WHERE id.split <> 'val'
) PIVOT (max(value) FOR source_column IN ('sex', 'chest_pain', 'rest_ecg', 'exercise_angina', 'clinic'))
