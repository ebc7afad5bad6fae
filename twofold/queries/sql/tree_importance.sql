WITH gains AS (
    SELECT p.model_name, p.tree_no, p.feature_no,
        sum(p.weight * p.impurity - l.weight * l.impurity - r.weight * r.impurity) AS gain
    FROM tree_nodes p
    JOIN tree_nodes l ON (l.model_name, l.tree_no, l.node_no) = (p.model_name, p.tree_no, p.left_no)
    JOIN tree_nodes r ON (r.model_name, r.tree_no, r.node_no) = (p.model_name, p.tree_no, p.right_no)
    GROUP BY ALL
),
scaled AS (
    SELECT model_name, feature_no,
        gain / if(kind = 'forest', nullif(sum(gain) OVER (PARTITION BY model_name, tree_no), 0), weight) AS gain
    FROM gains JOIN saved_models USING (model_name)
    JOIN (SELECT model_name, tree_no, weight FROM tree_nodes WHERE node_no = 0) USING (model_name, tree_no)
),
shares AS (
    SELECT model_name, feature_no, feature,
        coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_name), 0), 0) AS importance
    FROM model_features JOIN saved_models USING (model_name) LEFT JOIN scaled USING (model_name, feature_no)
    WHERE kind IN ('forest', 'boosting') GROUP BY model_name, feature_no, feature
)
SELECT model_name, feature, importance,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature_no))::INT AS place
FROM shares
