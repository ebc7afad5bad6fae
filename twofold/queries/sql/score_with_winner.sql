WITH exams AS (
    SELECT {source: 'test', no: row_id} AS id, * FROM exams_test WHERE trunc(target) IN (0, 1)
    UNION ALL BY NAME
    SELECT {source: 'feed', no: exam_id} AS id, * FROM exam_feed
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY revision DESC) = 1
), ${exam_cells},
models AS (FROM saved_models), ${model_answers},
scored AS (
    SELECT model_name AS grp, trunc(target) AS label, score, prediction
    FROM answers JOIN exams USING (id) WHERE exam_id IS NULL
), ${metrics},
winner AS (
    SELECT model_name FROM models LEFT JOIN metrics ON grp = model_name
    ORDER BY roc_auc DESC NULLS LAST, f1 DESC, model_order LIMIT 1
)
SELECT exam_id, revision, model_name, score, prediction
FROM answers JOIN winner USING (model_name) JOIN exams USING (id) WHERE exam_id IS NOT NULL
