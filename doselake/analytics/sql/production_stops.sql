WITH pauses AS (
    SELECT
        line_number, doser, run_time AS stopped_at,
        lead(run_time) OVER (PARTITION BY line_number, doser ORDER BY run_time) AS resumed_at,
        epoch_ms(resumed_at) - epoch_ms(run_time) AS millis
    FROM (SELECT DISTINCT line_number, doser, run_time FROM timed_runs)
), stops AS (
    SELECT *, median(millis) OVER (PARTITION BY line_number, doser) AS usual
    FROM pauses
    QUALIFY millis > 3 * usual
)
SELECT
    line_number, doser, stopped_at, resumed_at,
    millis / 1000 AS stop_seconds,
    usual / 1000 AS usual_seconds,
    (
        SELECT count(*) FROM timed_messages AS m
        WHERE type = 'FAULT' AND m.line_number = stops.line_number AND m.doser = stops.doser
            AND logged_at >= stopped_at AND logged_at < resumed_at
    ) AS n_faults
FROM stops
