WITH ${judged_lines}
SELECT file_id, line_no,
    CASE WHEN form <> 'record' THEN form WHEN label_column IS NULL THEN 'no_label_column'
         WHEN label_text IS NULL THEN 'missing_label' ELSE 'bad_label' END AS reason,
    line
FROM judged WHERE form <> 'blank' AND label IS NULL
