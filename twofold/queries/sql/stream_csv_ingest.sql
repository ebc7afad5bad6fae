WITH ${judged_lines}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (form = 'blank') AS n_blank,
    count(*) FILTER (form IN ('bad_quoting', 'extra_fields')) AS n_broken,
    count(*) FILTER (form = 'record' AND label IS NULL) AS n_bad_label,
    count(label) AS n_loaded, count(*) FILTER (label = 1) AS n_positive
FROM judged WHERE names IS NOT NULL GROUP BY file_id
