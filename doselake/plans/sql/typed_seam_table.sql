SELECT
    line_number, doser, program, program_set_volume, program_actual_volume, program_status,
    run_time, seam, seam_status, set_volume, actual_volume,
    upper_limit, peak_pressure, lower_limit, lowest_pressure,
    (list_count(figures) - list_count(numbers)
        + (prod_seam_dt IS NOT NULL AND run_time IS NULL)::INTEGER)::INTEGER AS n_unreadable,
    run_date
FROM seam_records
