WITH ${judged_lines}
SELECT file_id, (place - 1)::INT AS column_no, name AS column_name,
    if(name = label_column, 'label', 'feature') AS role,
    if(count(value) > count(amount), 'categorical', 'numeric') AS kind,
    count(line_no) - count(value) AS n_missing, count(amount) AS n_number,
    count(value) - count(amount) AS n_text
FROM headers JOIN header_names USING (file_id) LEFT JOIN fields USING (file_id, name)
GROUP BY file_id, place, name, label_column
