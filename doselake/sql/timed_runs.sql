-- The runs that have a doser and a time.
SELECT DISTINCT line_number, doser, run_cells, program, program_status, run_time, run_date
FROM seam_records
WHERE doser IS NOT NULL AND run_time IS NOT NULL
