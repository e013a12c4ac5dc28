-- The fault times that start a breakdown, with the seconds since the doser's breakdown before.
SELECT *, (epoch_ms(fault_at) - lag(epoch_ms(fault_at))
    OVER (PARTITION BY line_number, doser ORDER BY fault_at)) / 1000 AS seconds_since
FROM (
    SELECT * FROM fault_times
    QUALIFY coalesce(fault_at > lag(fault_at)
        OVER (PARTITION BY line_number, doser ORDER BY fault_at) + INTERVAL 600 SECONDS, true)
)
