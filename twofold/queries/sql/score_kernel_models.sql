WITH ${feed_messages}, ${exam_cells},
models AS (FROM saved_models WHERE kind = 'kernel'), ${model_answers}
SELECT model_name, id.exam_id, id.revision, output AS margin, score, prediction FROM answers
