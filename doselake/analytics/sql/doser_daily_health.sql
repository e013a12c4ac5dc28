WITH happenings (line_number, doser, log_date, what, code) AS (
    SELECT line_number, doser, run_date, 'run', program_status FROM timed_runs
    UNION ALL SELECT line_number, doser, run_date, 'seam', seam_status FROM seam_records
    UNION ALL SELECT line_number, doser, logged_at::DATE, 'message', type FROM message_records
    UNION ALL SELECT line_number, doser, changed_at::DATE, 'change', NULL FROM change_records
)
SELECT
    line_number, doser, log_date,
    count(*) FILTER (what = 'run') AS n_runs,
    count(*) FILTER (what = 'run' AND code = 'NOK') AS n_rejected_runs,
    count(*) FILTER (what = 'seam') AS n_seams,
    count(*) FILTER (what = 'seam' AND code = 'NOK') AS n_rejected_seams,
    count(*) FILTER (what = 'message' AND code = 'FAULT') AS n_faults,
    count(*) FILTER (what = 'message' AND code = 'WARNING') AS n_warnings,
    count(*) FILTER (what = 'change') AS n_changes
FROM happenings
WHERE doser IS NOT NULL AND log_date IS NOT NULL
GROUP BY ALL
