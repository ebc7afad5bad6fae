WITH ${all_splits}, ${exam_cells},
training AS (SELECT 0 AS grp, * FROM cells WHERE id.split = 'train'), ${column_statistics}
SELECT * FROM (
    SELECT id.split, id.row_id, source_column,
        if(fill_number IS NULL, NULL, coalesce(number, fill_number)) AS value
    FROM cells LEFT JOIN numbers USING (source_column) WHERE id.split <> 'val'
) PIVOT (max(value) FOR source_column IN (
    'age', 'rest_bp', 'cholesterol', 'bmi', 'ecg_leads', 'max_rate', 'st_depression', 'vessels', 'troponin'
))
