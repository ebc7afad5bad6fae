WITH exams AS (SELECT row_id AS id, * FROM exams_train ORDER BY row_id LIMIT 3), ${exam_cells},
models AS (FROM saved_models), ${model_answers},
inputs AS (
    SELECT model_name, string_agg(source_column, ',' ORDER BY first_no) AS input_columns
    FROM (SELECT model_name, source_column, min(feature_no) AS first_no FROM model_features GROUP BY ALL)
    GROUP BY model_name
)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY id))::INT AS example_no,
    id AS row_id, input_columns, score, prediction
FROM answers JOIN inputs USING (model_name)
