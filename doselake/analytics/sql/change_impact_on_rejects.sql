WITH moments AS (
    SELECT line_number, doser, changed_at, count(*) AS n_changes
    FROM change_records WHERE doser IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.*,
    count(*) FILTER (run_time < changed_at) AS n_before,
    count(*) FILTER (run_time >= changed_at) AS n_after,
    avg((program_status = 'NOK')::INTEGER) FILTER (run_time < changed_at) AS reject_share_before,
    avg((program_status = 'NOK')::INTEGER) FILTER (run_time >= changed_at) AS reject_share_after
FROM moments AS c
LEFT JOIN (SELECT * FROM timed_runs WHERE program_status IN ('OK', 'NOK')) AS r
    ON r.line_number = c.line_number AND r.doser = c.doser
    AND run_time >= changed_at - INTERVAL 24 HOURS AND run_time < changed_at + INTERVAL 24 HOURS
GROUP BY ALL
