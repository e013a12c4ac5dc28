SELECT
    line_number, doser, program, run_time,
    count(*) AS n_seams,
    program_actual_volume AS program_volume,
    sum(actual_volume)::DECIMAL(22, 3) AS seam_volume,
    (program_actual_volume - sum(actual_volume))::DECIMAL(22, 3) AS difference
FROM seam_records
GROUP BY line_number, doser, run_cells, program, run_time, program_actual_volume
HAVING count(actual_volume) = count(*) AND difference <> 0
