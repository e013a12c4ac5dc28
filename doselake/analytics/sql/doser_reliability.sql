SELECT
    b.line_number, b.doser,
    count(*) AS n_breakdowns,
    avg(seconds_since) AS mean_seconds_between,
    count(run_time) AS n_restarted,
    avg(epoch_ms(run_time) - epoch_ms(fault_at)) / 1000 AS mean_seconds_to_restart
FROM breakdown_starts AS b
ASOF LEFT JOIN timed_runs AS r
    ON r.line_number = b.line_number AND r.doser = b.doser AND fault_at < run_time
GROUP BY ALL
