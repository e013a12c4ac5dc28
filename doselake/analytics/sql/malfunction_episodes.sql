WITH marked AS (
    SELECT *, logged_at > INTERVAL 600 SECONDS
        + lag(logged_at) OVER (PARTITION BY line_number, doser ORDER BY time_order) AS opens
    FROM timed_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY line_number, doser ORDER BY time_order) AS episode
    FROM marked
)
SELECT
    line_number, doser,
    min(logged_at) AS started_at,
    max(logged_at) AS ended_at,
    count(*) AS n_messages,
    count(*) FILTER (type = 'FAULT') AS n_faults,
    (list(text ORDER BY time_order))[1] AS first_text,
    (list(text ORDER BY time_order) FILTER (type = 'FAULT'))[1] AS first_fault_text
FROM numbered
GROUP BY line_number, doser, episode
