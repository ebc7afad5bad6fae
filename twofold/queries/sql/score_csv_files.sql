WITH ${judged_lines}, ${exam_cells},
models AS (FROM saved_models WHERE model_name = 'logreg_l2'), ${model_answers},
inputs AS (FROM model_features SEMI JOIN models USING (model_name)),
mistyped AS (
    SELECT DISTINCT file_id, line_no, true AS has_text FROM fields JOIN inputs ON name = source_column
    WHERE is_numeric AND value IS NOT NULL AND amount IS NULL
),
statuses AS (
    SELECT file_id, line_no,
        CASE WHEN NOT list_has_all(names, (SELECT list(source_column) FROM inputs)) THEN 'missing_column'
             WHEN form <> 'record' THEN 'broken_line'
             WHEN has_text THEN 'wrong_type' ELSE 'scored' END AS status
    FROM formed LEFT JOIN mistyped USING (file_id, line_no) WHERE form NOT IN ('blank', 'unknown_file')
)
SELECT statuses.*, if(status = 'scored', score, NULL) AS score,
    if(status = 'scored', prediction, NULL) AS prediction
FROM statuses LEFT JOIN answers ON id.file_id = file_id AND id.line_no = line_no
