WITH exams AS (SELECT row_id AS id, * FROM exams_train), ${exam_cells},
held_out AS (SELECT DISTINCT run_id, fold, row_id FROM logged_cv_scores),
members AS (
    SELECT run_id, f.fold, row_id
    FROM (SELECT DISTINCT run_id, fold FROM held_out) f JOIN held_out USING (run_id)
    EXCEPT SELECT * FROM held_out
),
training AS (
    SELECT {run_id: run_id, fold: fold} AS grp, cells.* FROM members JOIN cells ON id = row_id
), ${column_statistics},
sizes AS (SELECT grp, count(DISTINCT id) AS n_train FROM training GROUP BY grp)
SELECT grp.run_id, grp.fold, source_column, n_train, fill_number, center, spread,
    NULL AS fill_text, NULL AS n_categories
FROM numbers
UNION ALL
SELECT grp.run_id, grp.fold, source_column, n_train, NULL, NULL, NULL, fill_text, count(*)
FROM categories JOIN sizes USING (grp) GROUP BY grp, source_column, n_train, fill_text
