WITH ${feed_messages}, ${exam_cells},
models AS (FROM saved_models WHERE model_name = 'gradient_boosting'), ${model_answers}
SELECT exam_id, revision, sent_at, score, prediction FROM exams JOIN answers USING (id)
