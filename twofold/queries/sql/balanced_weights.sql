WITH ${all_splits}
SELECT split, row_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM splits WHERE split <> 'test' AND label IS NOT NULL
