WITH ${all_splits}
SELECT split, row_id, label, age::DOUBLE AS age, rest_bp::DOUBLE AS rest_bp,
    if(isfinite(cholesterol), cholesterol, NULL) AS cholesterol,
    if(isfinite(bmi), bmi, NULL) AS bmi,
    ecg_leads::DOUBLE AS ecg_leads, max_rate::DOUBLE AS max_rate,
    if(isfinite(st_depression), st_depression, NULL) AS st_depression,
    vessels::DOUBLE AS vessels,
    if(isfinite(troponin), troponin, NULL) AS troponin,
    sex, chest_pain, rest_ecg, exercise_angina::VARCHAR AS exercise_angina, clinic
FROM splits WHERE label IS NOT NULL
