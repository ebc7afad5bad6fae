WITH ${probability_rows}, ${metrics}
SELECT grp AS run_id, n, brier, log_loss FROM metrics
