WITH pairs AS (
    SELECT
        line_number, doser, message,
        lead(message) OVER in_order AS next_message,
        epoch_ms(lead(logged_at) OVER in_order) - epoch_ms(logged_at) AS millis
    FROM timed_messages
    WHERE message IS NOT NULL
    WINDOW in_order AS (PARTITION BY line_number, doser ORDER BY time_order)
)
SELECT
    message, next_message,
    count(*) AS n_pairs,
    count(DISTINCT (line_number, doser)) AS n_dosers,
    count(*) / sum(count(*)) OVER (PARTITION BY message) AS share,
    avg(millis) / 1000 AS mean_seconds
FROM pairs
WHERE millis <= 600000
GROUP BY message, next_message
