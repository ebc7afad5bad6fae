-- Every file's names, every record's fields by name, and every line's form and label.
headers AS (
    SELECT *, if(coalesce(trim(header, ' '), '') = '', []::VARCHAR[], string_split(header, ',')) AS names,
        CASE WHEN list_contains(names, 'target') THEN 'target'
             WHEN list_contains(names, 'condition') THEN 'condition' END AS label_column
    FROM csv_files
),
header_names AS (
    SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers
),
formed AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
        CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
             WHEN names IS NULL THEN 'unknown_file'
             WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_quoting'
             WHEN len(raw) > len(names) THEN 'extra_fields'
             ELSE 'record' END AS form
    FROM csv_lines LEFT JOIN headers USING (file_id)
),
fields AS (
    SELECT file_id, line_no, name, name = label_column AS is_label,
        if(raw[place] LIKE '"%', replace(raw[place][2:-2], '""', '"'), raw[place]) AS unquoted,
        if(unquoted IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                        'nan', 'null'), NULL, unquoted) AS value,
        if(regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS amount
    FROM formed JOIN header_names USING (file_id) WHERE form = 'record'
),
judged AS (
    SELECT formed.*, value AS label_text, CASE trunc(amount) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label
    FROM formed LEFT JOIN (FROM fields WHERE is_label) USING (file_id, line_no)
),
exams AS (
    SELECT file_id, line_no, {file_id: file_id, line_no: line_no} AS id,
        max(amount) FILTER (name = 'age') AS age,
        max(amount) FILTER (name = 'rest_bp') AS rest_bp,
        max(amount) FILTER (name = 'cholesterol') AS cholesterol,
        max(amount) FILTER (name = 'bmi') AS bmi,
        max(amount) FILTER (name = 'ecg_leads') AS ecg_leads,
        max(amount) FILTER (name = 'max_rate') AS max_rate,
        max(amount) FILTER (name = 'st_depression') AS st_depression,
        max(amount) FILTER (name = 'vessels') AS vessels,
        max(amount) FILTER (name = 'troponin') AS troponin,
        max(value) FILTER (name = 'sex') AS sex,
        max(value) FILTER (name = 'chest_pain') AS chest_pain,
        max(value) FILTER (name = 'rest_ecg') AS rest_ecg,
        lower(max(value) FILTER (name = 'exercise_angina')) AS exercise_angina,
        max(value) FILTER (name = 'clinic') AS clinic
    FROM fields GROUP BY file_id, line_no
)
