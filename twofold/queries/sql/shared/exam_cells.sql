-- From exams(id, features): one row per exam and feature, with nulls for what is missing.
cells AS (
    SELECT id, column_no, source_column, if(isfinite(number), number, NULL) AS number, text
    FROM (
        SELECT id, unnest(range(9)) AS column_no,
            unnest(['age', 'rest_bp', 'cholesterol', 'bmi', 'ecg_leads', 'max_rate',
                    'st_depression', 'vessels', 'troponin']) AS source_column,
            unnest([age, rest_bp, cholesterol, bmi, ecg_leads, max_rate,
                    st_depression, vessels, troponin]::DOUBLE[]) AS number,
            NULL::VARCHAR AS text
        FROM exams
        UNION ALL
        SELECT id, unnest(range(9, 14)),
            unnest(['sex', 'chest_pain', 'rest_ecg', 'exercise_angina', 'clinic']), NULL,
            unnest([sex, chest_pain, rest_ecg, exercise_angina::VARCHAR, clinic])
        FROM exams
    )
)
