SELECT
    line_number, doser, period_start,
    count(*) AS n_judged,
    count(*) FILTER (seam_status = 'NOK') AS n_rejected,
    n_rejected / n_judged AS reject_share
FROM (
    SELECT *, time_bucket(INTERVAL 2 HOURS, run_time) - to_hours(unnest([0, 2, 4])) AS period_start
    FROM seam_records
    WHERE doser IS NOT NULL AND run_time IS NOT NULL AND seam_status IN ('OK', 'NOK')
)
GROUP BY line_number, doser, period_start
HAVING n_judged >= 20 AND n_rejected * 20 > n_judged
