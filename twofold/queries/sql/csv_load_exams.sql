WITH ${judged_lines}
SELECT file_id, line_no, folder, file_name, age, rest_bp, cholesterol, bmi, ecg_leads, max_rate,
    st_depression, vessels, troponin, sex, chest_pain, rest_ecg,
    CASE exercise_angina WHEN 'true' THEN true WHEN 'false' THEN false END AS exercise_angina,
    clinic, label
FROM judged JOIN exams USING (file_id, line_no) WHERE label IS NOT NULL
