WITH ${feed_messages}, ${exam_cells},
models AS (FROM saved_models WHERE model_name = 'logreg_l2'), ${model_answers}
SELECT exam_id, revision, clinic, taken_at, score, prediction FROM exams JOIN answers USING (id)
QUALIFY revision = max(revision) OVER (PARTITION BY exam_id)
