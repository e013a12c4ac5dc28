WITH actions (user_name, line_number, doser, instant, is_change) AS (
    SELECT user_name, line_number, doser, logged_at, false FROM message_records
    UNION ALL
    SELECT user_name, line_number, doser, changed_at, true FROM change_records
)
SELECT
    user_name,
    instant::DATE AS log_date,
    count(*) FILTER (NOT is_change) AS n_messages,
    count(*) FILTER (is_change) AS n_changes,
    count(DISTINCT (line_number, doser)) FILTER (doser IS NOT NULL) AS n_dosers,
    min(instant) AS first_at,
    max(instant) AS last_at
FROM actions
WHERE user_name IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL
