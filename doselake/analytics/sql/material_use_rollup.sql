SELECT
    CASE grouping(line_number, doser, run_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'doser' WHEN 3 THEN 'line' ELSE 'plant'
    END AS level,
    line_number, doser, run_date,
    count(*) AS n_seams,
    sum(set_volume)::DECIMAL(22, 3) AS set_volume,
    sum(actual_volume)::DECIMAL(22, 3) AS actual_volume,
    sum(greatest(actual_volume - set_volume, 0))::DECIMAL(22, 3) AS overdose
FROM seam_records
WHERE doser IS NOT NULL AND run_date IS NOT NULL AND actual_volume - set_volume IS NOT NULL
GROUP BY ROLLUP (line_number, doser, run_date)
HAVING count(*) > 0
