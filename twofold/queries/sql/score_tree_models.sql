WITH ${feed_messages}, ${exam_cells},
models AS (FROM saved_models WHERE kind IN ('forest', 'boosting')), ${model_answers}
SELECT model_name, id.exam_id, id.revision, output AS raw_output, score, prediction FROM answers
