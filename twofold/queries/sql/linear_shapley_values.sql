WITH exams AS (SELECT row_id AS id, * FROM exams_train), ${exam_cells},
models AS (FROM saved_models WHERE kind = 'linear'), ${model_answers},
usual AS (
    SELECT model_name, feature_no, avg(vector[feature_no + 1]) AS mean,
        intercept + sum(coefficient * mean) OVER (PARTITION BY model_name) AS base_value
    FROM (SELECT model_name, intercept, unnest(background) AS vector FROM models)
    JOIN model_features USING (model_name)
    GROUP BY model_name, feature_no, intercept, coefficient
)
SELECT model_name, id AS row_id, feature, x AS value, coefficient * (x - mean) AS phi, base_value
FROM encoded JOIN usual USING (model_name, feature_no)
