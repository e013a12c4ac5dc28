SELECT
    f.line_number, f.doser, fault_at,
    count(run_time) AS n_seams,
    count(*) FILTER (seam_status = 'NOK') AS n_rejected,
    avg(peak_pressure) AS mean_peak,
    max(peak_pressure) AS max_peak
FROM fault_times AS f
LEFT JOIN seam_records AS s
    ON s.line_number = f.line_number AND s.doser = f.doser
    AND run_time >= fault_at - INTERVAL 6 HOURS AND run_time < fault_at
GROUP BY ALL
