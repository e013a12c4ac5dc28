WITH latest AS (
    SELECT * FROM change_records
    WHERE changed_at IS NOT NULL
    QUALIFY time_order = max(time_order) OVER (PARTITION BY line_number, doser, changed_at)
)
SELECT
    r.line_number, r.doser, program, run_time, program_status,
    changed_at, component, parameter, new_value
FROM timed_runs AS r
ASOF LEFT JOIN latest AS c
    ON c.line_number = r.line_number AND c.doser = r.doser AND run_time >= changed_at
