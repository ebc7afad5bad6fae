WITH ${judged_lines},
files AS (
    SELECT *, (SELECT count(*) FROM formed f WHERE f.file_id = h.file_id AND form = 'record') AS n
    FROM headers h
)
SELECT folder,
    CASE WHEN train.n IS NULL THEN 'missing_train'
         WHEN test.n IS NULL THEN 'missing_test'
         WHEN 0 IN (len(train.names), len(val.names), len(test.names)) THEN 'empty_file'
         WHEN train.label_column IS NULL THEN 'no_label'
         WHEN NOT list_contains(val.names, train.label_column)
           OR NOT list_contains(test.names, train.label_column) THEN 'label_not_in_all'
         ELSE 'ok' END AS status,
    train.label_column, if(train.label_column IS NULL, NULL, len(train.names) - 1)::INT AS n_features,
    train.n AS train_rows, val.n AS val_rows, test.n AS test_rows
FROM (SELECT DISTINCT folder FROM csv_files)
LEFT JOIN (FROM files WHERE file_name = 'train.csv') train USING (folder)
LEFT JOIN (FROM files WHERE file_name = 'val.csv') val USING (folder)
LEFT JOIN (FROM files WHERE file_name = 'test.csv') test USING (folder)
