WITH deliveries AS (
    SELECT
        line_number, kind, coalesce(doser, '') AS doser,
        TRY_CAST(names[1] AS DATE) AS log_date,
        min(arrived_at)::DATE AS arrived_on
    FROM sound_logs
    WHERE regexp_full_match(names[1], '\d{4}-\d\d-\d\d') AND year(log_date) BETWEEN 1970 AND 2099
    GROUP BY ALL
), due AS (
    SELECT line_number, kind, doser, unnest(generate_series(
        min(log_date), (SELECT max(log_date) FROM deliveries), INTERVAL 1 DAY
    ))::DATE AS log_date
    FROM deliveries
    GROUP BY line_number, kind, doser
)
SELECT
    line_number, kind, doser, log_date,
    CASE WHEN arrived_on IS NULL THEN 'missing' ELSE 'late' END AS status,
    (arrived_on - log_date)::INTEGER AS delay_days
FROM due
LEFT JOIN deliveries USING (line_number, kind, doser, log_date)
WHERE arrived_on IS NULL OR arrived_on - log_date > 1
