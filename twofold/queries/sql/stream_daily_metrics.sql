WITH ${usable_rows},
scored AS (SELECT {run_id: run_id, scored_on: scored_at::DATE} AS grp, * FROM usable), ${metrics}
SELECT grp.run_id, grp.scored_on, n, n_positive, accuracy, f1, brier FROM metrics
