-- From training(grp, cells): the statistics of every column that has a value, and its features.
medians AS (
    SELECT grp, column_no, median(number) AS fill_number
    FROM training GROUP BY ALL HAVING count(number) > 0
),
numbers AS (
    SELECT grp, column_no, source_column, fill_number, count(*) AS n_train,
        avg(coalesce(number, fill_number)) AS center,
        if(min(number) = max(number), 1, stddev_pop(coalesce(number, fill_number))) AS spread
    FROM training JOIN medians USING (grp, column_no) GROUP BY ALL
),
categories AS (
    SELECT grp, column_no, source_column, text AS category,
        first(text) OVER (PARTITION BY grp, column_no ORDER BY count(*) DESC, text) AS fill_text
    FROM training WHERE text IS NOT NULL GROUP BY grp, column_no, source_column, text
),
features AS (
    SELECT (row_number() OVER (PARTITION BY grp ORDER BY column_no, category) - 1)::INT AS feature_no,
        coalesce('cat__' || source_column || '_' || category, 'num__' || source_column) AS feature,
        source_column, fill_number, center, spread, fill_text, category
    FROM (FROM numbers UNION ALL BY NAME FROM categories)
),
modes AS (SELECT DISTINCT source_column, fill_text FROM categories)
