-- The timed change records of whole settings, numbered within their setting.
SELECT *, row_number() OVER (
    PARTITION BY line_number, doser, component, parameter ORDER BY time_order
) AS step
FROM change_records
WHERE doser IS NOT NULL AND component IS NOT NULL AND parameter IS NOT NULL
    AND changed_at IS NOT NULL
