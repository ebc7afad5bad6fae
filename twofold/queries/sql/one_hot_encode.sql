WITH ${all_splits}, ${exam_cells},
training AS (SELECT 0 AS grp, * FROM cells WHERE id.split = 'train' AND text IS NOT NULL),
${column_statistics}
SELECT id.split, id.row_id, c.source_column, feature_no AS slot, feature
FROM cells c JOIN modes m USING (source_column)
LEFT JOIN features f ON f.source_column = c.source_column AND f.category = coalesce(text, m.fill_text)
WHERE id.split <> 'val'
