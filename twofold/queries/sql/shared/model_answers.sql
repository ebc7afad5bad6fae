-- From cells and models (rows of saved_models): each model's encoding of and answer to each exam.
encoded AS (
    SELECT model_name, id, feature_no, feature, coefficient,
        if(is_numeric, (coalesce(number, fill_number) - center) / spread,
           (coalesce(text, fill_text) = category)::DOUBLE) AS x
    FROM cells JOIN model_features USING (source_column) SEMI JOIN models USING (model_name)
),
vectors AS (
    SELECT model_name, id, list(x ORDER BY feature_no) AS xs,
        sum(coefficient * x ORDER BY feature_no) AS linear
    FROM encoded GROUP BY ALL
),
descent AS (
    WITH RECURSIVE walk AS (
        SELECT model_name, id, xs, tree_no, node_no
        FROM vectors JOIN tree_nodes USING (model_name) WHERE node_no = 0
        UNION ALL
        SELECT model_name, id, xs, tree_no, if(xs[feature_no + 1] <= threshold, left_no, right_no)
        FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE feature_no >= 0
    )
    SELECT model_name, id, sum(leaf_value ORDER BY tree_no) AS leaf_sum,
        leaf_sum / count(*) AS leaf_mean
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE feature_no < 0 GROUP BY ALL
),
similarity AS (
    SELECT model_name, id,
        sum(s.weight * exp(-gamma * list_distance(xs, s.point) ^ 2) ORDER BY s.weight) AS kernel
    FROM vectors JOIN (SELECT model_name, gamma, unnest(support) AS s FROM models) USING (model_name)
    GROUP BY ALL
),
answers AS (
    SELECT model_name, id,
        CASE kind WHEN 'linear' THEN intercept + linear
                  WHEN 'kernel' THEN intercept + kernel
                  WHEN 'boosting' THEN intercept + learning_rate * leaf_sum
                  ELSE leaf_mean END AS output,
        if(kind = 'forest', output, 1 / (1 + exp(-(sigmoid_slope * output + sigmoid_shift)))) AS score,
        (output > if(kind = 'forest', 0.5, 0))::INT AS prediction
    FROM vectors JOIN models USING (model_name)
    LEFT JOIN descent USING (model_name, id) LEFT JOIN similarity USING (model_name, id)
)
