SELECT
    line_number, doser, fault_at,
    count(DISTINCT changed_at) AS n_change_times,
    max(changed_at) AS last_change_at
FROM fault_times
JOIN change_records USING (line_number, doser)
WHERE changed_at BETWEEN fault_at - INTERVAL 60 MINUTES AND fault_at
GROUP BY ALL
