WITH ${all_splits}
SELECT split, row_id, label,
    CASE WHEN target IS NULL OR isnan(target) THEN 'missing'
         WHEN label IS NULL THEN 'out_of_range' END AS problem
FROM splits
