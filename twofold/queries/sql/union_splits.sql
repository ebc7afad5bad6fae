SELECT 'train' AS split, * FROM exams_train
UNION ALL BY NAME
SELECT 'val' AS split, * FROM exams_val
