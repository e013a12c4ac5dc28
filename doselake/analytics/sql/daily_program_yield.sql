SELECT
    line_number, doser, program, run_date,
    count(*) AS n_runs,
    count(*) FILTER (program_status = 'OK') AS n_ok,
    count(*) FILTER (program_status = 'NOK') AS n_rejected,
    n_ok / nullif(n_ok + n_rejected, 0) AS good_share
FROM timed_runs
WHERE program IS NOT NULL
GROUP BY line_number, doser, program, run_date
